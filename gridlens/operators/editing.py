"""Cell edits typed into the grid, and row selection.

An edit log has one row per edit: ``edit_id``, the row key, ``column_name``,
``new_value`` (text; null sets the cell to null) and ``seq``.  Rows with the
same ``edit_id`` are copies.

Classification, in order:

1. ``unknown_column`` -- ``column_name``, ignoring case, names no column;
2. ``key_column``     -- it names a key column;
3. ``unknown_row``    -- no row of the target has the key;
4. ``bad_value``      -- a non-null value does not read as the column's type
   (see ``gridlens.functions.casting``);
5. the remaining edits of one cell (key, column ignoring case) compete: the
   highest ``seq`` wins, a tie goes to the greater ``new_value`` with null the
   smallest, and a full tie to the greater ``edit_id``.  The winner is
   ``applied``, the others ``superseded``.

Applying edits never changes the row count or a column type and never writes
the source.  Winners are found with one aggregation keyed by row that also
pivots cells into columns; its partial aggregation collapses a heavily
edited row before the shuffle, and the result joins the table on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.casting import read_text_as
from gridlens.operators.joins import keys_present

REJECTIONS = ("unknown_column", "key_column", "unknown_row", "bad_value")


def _column_types(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def _editable(schema: T.StructType, key: Sequence[str]) -> dict[str, T.DataType]:
    keys = {k.lower() for k in key}
    return {
        n: t
        for n, t in _column_types(schema).items()
        if n not in keys and not isinstance(t, (T.StructType, T.ArrayType, T.MapType))
    }


def _readable_for_column(column: Column, value: Column, types: dict[str, T.DataType]) -> Column:
    """Whether ``value`` reads as the type of the column named by ``column``."""
    by_type: dict[str, tuple[T.DataType, list[str]]] = {}
    for name, data_type in types.items():
        by_type.setdefault(data_type.simpleString(), (data_type, []))[1].append(name)
    check = F.lit(False)
    for data_type, names in by_type.values():
        check = F.when(column.isin(names), read_text_as(value, data_type).isNotNull()).otherwise(check)
    return value.isNull() | check


def classify_edits(
    edits: DataFrame, target: DataFrame, key: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Every distinct edit with ``outcome`` and ``column`` (the lower-cased column name)."""
    key = list(key)
    schema = target.schema
    all_columns = _column_types(schema)
    editable = _editable(schema, key)
    # Rows with one edit_id are whole copies, so ``distinct`` keeps one of each.
    e = edits.distinct().withColumn("column", F.lower("column_name"))
    known_rows = keys_present(target, e, key).withColumn("_row_exists", F.lit(True))
    e = e.join(known_rows, key, "left")
    readable = _readable_for_column(F.col("column"), F.col("new_value"), editable)
    rejection = (
        F.when(~F.col("column").isin(list(all_columns)), "unknown_column")
        .when(F.col("column").isin([k.lower() for k in key]), "key_column")
        .when(F.col("_row_exists").isNull(), "unknown_row")
        .when(~readable, "bad_value")
    )
    e = e.withColumn("_rejection", rejection).drop("_row_exists")
    cell = key + ["column"]
    contenders = e.where(F.col("_rejection").isNull())
    winners = contenders.groupBy(*cell).agg(
        F.max(F.struct("seq", "new_value", "edit_id")).getField("edit_id").alias("_winner")
    )
    classified = e.join(winners, cell, "left")
    outcome = F.coalesce(
        F.col("_rejection"),
        F.when(F.col("edit_id") == F.col("_winner"), "applied").otherwise("superseded"),
    )
    return classified.withColumn("outcome", outcome).drop("_rejection", "_winner")


def cell_patches(
    edits: DataFrame, schema: T.StructType, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per edited key: for each of ``columns``, the winning edit of that cell or null.

    Each patch column is a struct ``(seq, new_value, edit_id)`` (without
    ``edit_id`` when the log has none).  Edits that name unknown or key
    columns or carry unreadable values are dropped first, so they never beat
    a valid edit.
    """
    key = list(key)
    editable = _editable(schema, key)
    wanted = [c.lower() for c in columns]
    for c in wanted:
        if c not in editable:
            raise ValueError(f"column {c!r} cannot be edited")
    # Repeated copies of an edit cannot change a maximum, so the log is not
    # de-duplicated here; filters on the key then reach the edit-log scan.
    e = edits.withColumn("column", F.lower("column_name"))
    e = e.where(F.col("column").isin(wanted))
    e = e.where(_readable_for_column(F.col("column"), F.col("new_value"), {c: editable[c] for c in wanted}))
    # A log without edit ids breaks a full tie between copies, which are equal anyway.
    patch = F.struct(*["seq", "new_value"] + (["edit_id"] if "edit_id" in edits.columns else []))
    return e.groupBy(*key).agg(
        *[F.max(F.when(F.col("column") == c, patch)).alias(f"_patch_{c}") for c in wanted]
    )


def apply_edits(
    df: DataFrame,
    edits: DataFrame,
    key: Sequence[str] = ("query_id",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with the winning edits of ``columns`` (default: every editable column) applied.

    String columns take the text exactly as typed, other types the trimmed
    text read as the type; a null value sets the cell to null.  Edits of keys
    absent from ``df`` are ignored.
    """
    key = list(key)
    schema = df.schema
    if columns is None:
        columns = list(_editable(schema, key))
    wanted = [c.lower() for c in columns]
    patches = cell_patches(edits, schema, key, wanted)
    joined = df.join(patches, key, "left")
    out = []
    for f in schema.fields:
        c = f.name.lower()
        if c in wanted:
            patch = F.col(f"_patch_{c}")
            value = read_text_as(patch.getField("new_value"), f.dataType)
            out.append(F.when(patch.isNotNull(), value).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def row_select(df: DataFrame, key: Sequence[str], values: Sequence[object]) -> DataFrame:
    """The row whose key equals ``values`` exactly (zero or one row for a unique key)."""
    cond = F.lit(True)
    for k, v in zip(key, values, strict=True):
        cond = cond & F.col(k).eqNullSafe(F.lit(v))
    return df.where(cond)
