"""Formatting of conversations for training: heterogeneous layouts to canonical turns, and those to marked-up text.

A row's layout is told by its fingerprint, a hash of the nested field paths that it has. Each known fingerprint selects
a mapping, which is data: where the turns lie, or which fields make which turn. Fields that no layout names are ignored.

A conversation becomes one text in which every turn reads `### role`, a new line, the text and `</turn>`. Those marks
and backslashes are escaped inside texts, so the text can always be taken apart again. `loss_spans` marks what the
assistant said, the part that a model is trained to produce.

Null roles and texts are empty. Turns come by their number, null first; equal numbers by role, then text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Layout: for a list of messages the list and its role and text fields; else the (role, field) pairs in order.
LAYOUTS = (
    (("messages", "role", "content"),),
    (("conversations", "from", "value"),),
    (("system", "system"), ("user", "prompt"), ("assistant", "response")),
    (("user", "prompt"), ("assistant", "response")),
    (("user", "prompt"), ("assistant", "completion")),
    (("user", "instruction"), ("user", "input"), ("assistant", "output")),
    (("user", "instruction"), ("assistant", "output")),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
#: Tables with one row per turn: the columns of its number, role and text.
TURN_ROWS = (("turn", "role", "text"), ("turn", "speaker", "text"), ("turn", "role", "content"))
LINE_SCHEMA = (
    "messages array<struct<role: string, content: string>>, conversations array<struct<`from`: string, value: string>>, "
    "system string, prompt string, response string, completion string, instruction string, input string, output string"
)
TURNS = "array<struct<role: string, text: string>>"
OPEN, CLOSE, SPOKEN = "###", "</turn>", "assistant"


def layout_paths(layout: tuple) -> list[str]:
    """The nested field paths that a layout needs."""
    return sorted(p for part in layout for p in ([part[0], *(f"{part[0]}[].{f}" for f in part[1:])] if len(part) == 3 else [part[1]]))


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


LISTS = sorted({p.split("[]")[0] for layout in LAYOUTS for p in layout_paths(layout) if "[]" in p})


def line_paths(line: str) -> Column:
    """The field paths of the object in a column of JSON texts, with those of all entries of its lists."""

    def nested(name: str) -> Column:
        entries = F.from_json(F.get_json_object(line, f"$.{name}"), "array<map<string, string>>")
        return F.transform(F.flatten(F.transform(entries, F.map_keys)), lambda k: F.concat(F.lit(f"{name}[]."), k))

    none = F.array().cast("array<string>")
    return F.concat(*(F.coalesce(p, none) for p in (F.json_object_keys(line), *map(nested, LISTS))))


def fits_layout(paths: str, layout: tuple) -> Column:
    """Whether the fingerprint of those paths that a layout needs is the layout's own."""
    needed = layout_paths(layout)
    own = F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, needed))))
    return F.sha2(F.array_join(own, ","), 256) == fingerprint(needed)


def _turns(layout: tuple, record: str = "") -> Column:
    """The turns that a layout finds in the fields of a row, or of its struct `record`."""
    if len(layout[0]) == 3:
        name, role, text = layout[0]
        found = F.transform(record + name, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    else:
        found = F.array(*(F.struct(F.lit(role).alias("role"), F.col(record + field).alias("text")) for role, field in layout))
    roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(found, lambda t: F.struct(F.coalesce(roles[t.role], t.role).alias("role"), t.text.alias("text"))).cast(TURNS)


def schema_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """The nested field paths of a schema; `[]` stands for the elements of a list."""
    if isinstance(schema, T.ArrayType):
        return schema_paths(schema.elementType, f"{prefix}[]")
    if not isinstance(schema, T.StructType):
        return []
    names = [(f"{prefix}.{f.name}" if prefix else f.name, f.dataType) for f in schema]
    return [p for name, kind in names for p in (name, *schema_paths(kind, name))]


def turns_from_table(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turn, role, text) rows from a table in any known layout; one that isn't known raises ValueError."""
    paths = schema_paths(table.schema)

    def fits(needed: list[str]) -> bool:
        return fingerprint([p for p in paths if p in needed]) == fingerprint(needed)

    for names in TURN_ROWS:
        if fits(list(names)):
            return table.select(key, *(F.col(name).alias(to) for name, to in zip(names, TURN_ROWS[0], strict=True)))
    for layout in LAYOUTS:
        if fits(layout_paths(layout)):
            return table.select(key, F.posexplode(_turns(layout)).alias("turn", "said")).select(key, "turn", "said.*")
    raise ValueError(f"no known conversation layout in {sorted(paths)}")


def turns_from_lines(lines: DataFrame, line: str = "line", turns: str = "turns") -> DataFrame:
    """`lines` with the canonical turns of the JSON object in each `line`; null where no layout fits."""
    record, paths = "__record", "__paths"
    rows = lines.withColumns({record: F.from_json(line, LINE_SCHEMA), paths: line_paths(line)})
    found = F.lit(None).cast(TURNS)
    for layout in reversed(LAYOUTS):  # the first one that fits counts
        found = F.when(fits_layout(paths, layout), _turns(layout, f"{record}.")).otherwise(found)
    return rows.withColumn(turns, found).drop(record, paths)


def escaped(text: Column) -> Column:
    """`text` without the marks of the template: a backslash and a letter stand for each."""
    for mark, code in (("\\", "\\\\"), (OPEN, "\\h"), (CLOSE, "\\t")):
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """What `escaped` was given. Texts are cut at doubled backslashes, so that each code is read once."""
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\h"), F.lit(OPEN)), F.lit("\\t"), F.lit(CLOSE))), "\\")


def format_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, `formatted`, `loss_spans`) per conversation, from one row per turn.

    Spans are start and end in code points, end exclusive, of each assistant text as it stands in `formatted`.
    A new line in a role is written as a blank.
    """
    order = Window.partitionBy(key).orderBy(turn, role, text)
    head = F.concat(F.lit(f"{OPEN} "), escaped(F.translate(F.coalesce(role, F.lit("")), "\n", " ")), F.lit("\n"))
    rows = turns.select(key, F.row_number().over(order).alias("at"), F.coalesce(F.col(role) == SPOKEN, F.lit(False)).alias("spoken"), head.alias("head"), escaped(F.coalesce(text, F.lit(""))).alias("body"))
    size = F.length("head") + F.length("body") + len(CLOSE) + 1
    before = F.coalesce(F.sum(size).over(Window.partitionBy(key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = before + F.length("head")
    rows = rows.select(key, F.struct("at", F.concat("head", "body", F.lit(f"{CLOSE}\n")).alias("piece"), "spoken", start.alias("start"), (start + F.length("body")).alias("end")).alias("turn"))
    joined = rows.groupBy(key).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.spoken), lambda t: F.struct(t.start.alias("start"), t.end.alias("end")))
    return joined.select(key, F.array_join(F.transform("turns", lambda t: t.piece), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: str) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, f"{CLOSE}\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(OPEN) + 2))).alias("role"), unescaped(F.substr(piece, F.length(role) + 2)).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations in any known layout and describe each by what its formatted text says."""
    rows = format_turns(turns_from_table(conversations)).withColumn("turns", read_turns("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
