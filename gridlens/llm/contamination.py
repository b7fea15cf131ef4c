"""Finding benchmark passages in a corpus by winnowing, with DataFrame functions only.

Words are runs of letters and digits, with A-Z lower-cased. A passage counts as found where WINDOW consecutive
words of a benchmark item occur in a document; an item with fewer words must occur whole.

Every window of a text keeps its smallest k-gram hash as a fingerprint. Two texts that share a window share its
fingerprint, so joining the fingerprints misses nothing; each hit is then extended along its alignment and compared
word by word, so hash collisions add nothing.

Null texts have no words; items without words are never found. A null item id is found but not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_table, saved

WINDOW = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Low bits of a fingerprint that hold its position; the others hold the hash.
POSITION_BITS = 26


def words(text: str) -> Column:
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, GAP), "")


def with_fingerprints(texts: DataFrame, span: int, out: str = "print") -> DataFrame:
    """One row per fingerprint of the `words` of each row; texts that share `span` words share a fingerprint.

    `print` has the hash in its high bits and the position in the low POSITION_BITS. At a text's end,
    grams and windows are cut short; that adds a few fingerprints and takes none away.
    """
    gram = (span + 1) // 2
    window = span - gram + 1

    def ahead(values: str, at: Column, n: int) -> list[Column]:
        return [F.get(values, at + i) for i in range(1, n)]

    def gram_hash(word: Column, at: Column) -> Column:
        return F.shiftleft(F.shiftright(F.xxhash64(word, *ahead("words", at, gram)), POSITION_BITS), POSITION_BITS) + at

    texts = texts.withColumn("__grams", F.transform("words", gram_hash))
    if window > 1:
        texts = texts.withColumn("__grams", F.transform("__grams", lambda gram, at: F.least(gram, *ahead("__grams", at, window))))
    return texts.withColumn(out, F.explode(F.array_distinct("__grams"))).drop("__grams")


def _hits(docs: DataFrame, items: DataFrame, span: int, key: str) -> DataFrame:
    """Alignments (document, item, shift) at which a fingerprint of both agrees."""

    def prints(texts: DataFrame, *keep: str) -> DataFrame:
        position = F.col("print").bitwiseAND((1 << POSITION_BITS) - 1)
        return with_fingerprints(texts, span).select(*keep, F.shiftright("print", POSITION_BITS).alias("hash"), position.alias("at"))

    known = saved(prints(items, "item", "span").withColumnRenamed("at", "item_at"), "benchmark-prints")
    found = prints(docs, key).join(known, "hash")
    return found.select(key, "item", "span", (F.col("at") - F.col("item_at")).alias("shift"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document that holds benchmark passages: `n_hit` words inside them and the `items` found, as strings.

    `key` must be unique in `docs`. `benchmark` has item_id and text. Documents without passages have no row.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("id"), words("text").alias("words"))
        .where(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set("id").alias("ids"))
        .select(F.sha2(F.concat_ws(" ", "words"), 256).alias("item"), "words", "ids", F.least(F.size("words"), F.lit(window)).alias("span"))
    )
    items = saved(items, "benchmark-items")
    spans = [r["span"] for r in items.select("span").distinct().collect()]  # at most `window` numbers
    texts = docs.select(key, words(text).alias("words"))
    hits = [_hits(texts, items.where(F.col("span") == span), span, key) for span in spans]
    if not hits:
        return docs.select(key, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    for more in hits[1:]:
        hits[0] = hits[0].unionByName(more)
    aligned = saved(hits[0].distinct(), "benchmark-hits")
    found = aligned.groupBy(key, "item", "span").agg(F.collect_list(F.col("shift").cast("int")).alias("shifts")).join(items.select("item", "words", "ids"), "item")
    found = found.groupBy(key).agg(F.collect_list(F.struct("words", "ids", "span", "shifts")).alias("found"))

    def checked(own: Column) -> Column:
        """Per item its ids and the runs of words in which it agrees with a document's `own` words."""

        def runs(item: Column, shift: Column) -> Column:
            first = F.greatest(F.lit(0), -shift)
            last = F.least(F.size(item.words), F.size(own) - shift) - item.span
            places = F.when(last >= first, F.sequence(first, F.greatest(first, last))).otherwise(F.array().cast("array<int>"))
            agree = F.filter(places, lambda at: F.slice(item.words, at + 1, item.span) == F.slice(own, at + shift + 1, item.span))
            return F.transform(agree, lambda at: F.struct((at + shift).alias("start"), (at + shift + item.span).alias("end")))

        return F.transform("found", lambda item: F.struct(item.ids.alias("ids"), F.flatten(F.transform(item.shifts, lambda shift: runs(item, shift))).alias("runs")))

    # the words are made once per document and bound to a name, however many alignments are checked
    compared = docs.select(key, text).join(found, key).select(key, F.explode(F.transform(F.array(words(text)), checked)).alias("found"))
    covered = F.aggregate(
        F.array_sort(F.flatten(F.transform("found", lambda item: item.runs))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, run: F.struct(
            (done.n + F.greatest(F.lit(0), run.end - F.greatest(run.start, done.end))).alias("n"),
            F.greatest(done.end, run.end).alias("end"),
        ),
        lambda done: done.n,
    )
    ids = F.flatten(F.transform(F.filter("found", lambda item: F.size(item.runs) > 0), lambda item: item.ids))
    return compared.select(key, covered.alias("n_hit"), F.array_sort(F.array_distinct(ids)).alias("items")).where("n_hit > 0")


def with_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", share: int = 20) -> DataFrame:
    """Per document its words, the words inside benchmark passages, the items found, and whether it is contaminated.

    Contaminated documents have at least one word in `share` inside a passage.
    """
    found = benchmark_passages(docs, benchmark, key, text)
    count = F.coalesce(F.size(F.array_remove(F.split(text, GAP), "")), F.lit(0)).cast("long")
    rows = docs.select(key, count.alias("n_words")).join(found, key, "left")
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select(
        key, "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (share * hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it is benchmark text, with a digest of the items found."""
    found = with_contamination(read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
