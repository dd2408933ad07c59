"""License notices in texts, found by MinHash bands over overlapping windows.

A notice of n five-word shingles is looked for in windows of 1.5 n shingles that
overlap so far that any run of n lies whole inside one. Each band is the least of
one seeded hash over a window. A window that holds four fifths of a notice shares
at least 0.47 of all their shingles with it, so that the 16 bands miss it with a
probability of 4 in 100,000. A window can share a band only if it holds the very
shingle that gave the notice its value there, so windows are laid out around
those shingles alone. Notices that share a band are then checked exactly.

Notices of under five words have no shingle and must stand in the text word for
word. They are compared wherever their least common word stands. Licenses quote
and resemble each other, so that of matches that use the same words the longest
counts. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.llm.license_notices import all_notices

WORDS = 5
BANDS = 16
LEAST_CONTAINED = 0.8
#: Words too common to look for a short notice by them.
COMMON = frozenset("a an by for in is of or terms the this under".split())


def notice_table(spark: SparkSession) -> DataFrame:
    """The known notices as ``license`` and ``text``."""
    return spark.createDataFrame(all_notices(), "license string, text string")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: str) -> Column:
    """Words in lower case without punctuation, but for a plus after a digit, as in GPLv2+."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}+]|(?<![0-9])\+)+", " ")), " ")


def _shingles(words: Column) -> Column:
    """A hash of the five words from each word on; the last four have fewer."""
    return F.transform(words, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]))


def _bands(shingles: Column) -> Column:
    """For each band, the least hash and the shingle that has it."""
    return F.array(*[F.array_min(F.transform(shingles, lambda x: F.struct(
        F.xxhash64(x, F.lit(band)).alias("least"), x.alias("shingle")))) for band in range(BANDS)])


def _anchor(words: list[str]) -> int:
    """Position of the word by which a short notice is looked for."""
    return max(range(len(words)), key=lambda i: (words[i] not in COMMON, len(words[i])))


def _long_matches(held: DataFrame, rows: list) -> DataFrame:
    """Where texts hold four fifths of a notice of five words or more."""
    spark, by_size = held.sparkSession, {}
    for i, r in enumerate(rows):
        by_size.setdefault(len(r["notice"]), []).append((i, [b["least"] for b in r["bands"]], [b["shingle"] for b in r["bands"]]))
    sizes = spark.createDataFrame(
        [(n, sorted({x for *_, marks in known for x in marks}), [(i, least) for i, least, _ in known])
         for n, known in by_size.items()], "n int, marks array<long>, known array<struct<notice: int, bands: array<long>>>")
    notices = spark.createDataFrame([(i, r["license"], r["notice"]) for i, r in enumerate(rows)],
                                    "i int, license string, notice array<long>")
    n = F.col("n")
    width = n + F.floor(n / 2).cast("int")
    step = width - n + 1
    at = F.filter(F.transform("shingles", lambda x, i: F.when(F.array_contains("marks", x), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(at, lambda i: F.transform(
        F.sequence(F.greatest(F.lit(0), F.ceil((i - width + 1) / step)).cast("int"), F.floor(i / step).cast("int")),
        lambda k: (k * step).cast("int")))))
    laid = (held.join(F.broadcast(sizes), F.arrays_overlap("hits", "marks"))
            .select("id", "n", "known", "shingles", F.explode(starts).alias("start"))
            .select("id", "n", "known", "start", F.slice("shingles", F.col("start") + 1, width).alias("window"),
                    # a notice with words put in may reach beyond the window
                    F.slice("shingles", F.greatest(F.lit(0), F.col("start") - n) + 1, width + 2 * n).alias("close")))
    alike = _once(F.transform(_bands(F.col("window")), lambda b: b["least"]), lambda bands: F.filter(
        "known", lambda k: F.arrays_overlap(k["bands"], bands)))
    near = (laid.select("id", "n", "start", "window", "close", F.explode(F.transform(alike, lambda k: k["notice"])).alias("i"))
            .join(F.broadcast(notices), "i").withColumn("common", F.array_intersect("notice", "close"))
            .withColumn("contained", F.size("common") / n).where(F.col("contained") >= LEAST_CONTAINED))
    back = F.reverse("window")
    first = F.array_position("window", F.array_intersect("window", "notice")[0]) - 1
    last = F.size("window") - F.array_position(back, F.array_intersect(back, F.col("notice"))[0])
    return near.select("id", "license", "contained", (F.size("common") + WORDS - 1).alias("words"),
                       (F.col("start") + first).alias("word"), (F.col("start") + last + WORDS - 1).alias("end"), "common")


def _short_matches(held: DataFrame, rows: list) -> DataFrame:
    """Where texts hold a notice of under five words."""
    known = held.sparkSession.createDataFrame(
        [(r["license"], r["words"], r["words"][_anchor(r["words"])], _anchor(r["words"])) for r in rows],
        "license string, notice array<string>, anchor string, before int")
    size, word = F.size("notice"), F.col("at") - F.col("before")
    low = F.greatest(F.lit(0), word + size - WORDS)
    return (held.select("id", "shingles", F.explode("anchors").alias("a")).select("id", "shingles", "a.at", "a.anchor", "a.around")
            .join(F.broadcast(known), "anchor")
            .where(F.slice("around", F.lit(WORDS - 1) - F.col("before"), size) == F.col("notice"))
            .select("id", "license", F.lit(1.0).alias("contained"), size.alias("words"), word.cast("long").alias("word"),
                    (word + size - 1).cast("long").alias("end"),
                    # the shingles that hold the whole notice
                    F.slice("shingles", low + 1, word - low + 1).alias("common")))


def _unrivalled(matches: Column) -> Column:
    """Matches without those whose words belong to a longer match of another license."""
    def rival(k: Column, m: Column) -> Column:
        return ((k["license"] != m["license"]) & (k["word"] <= m["end"]) & (m["word"] <= k["end"])
                & ((k["words"] > m["words"]) | (k["contained"] > m["contained"]))
                & ((F.greatest(k["words"], m["words"]) < WORDS) | F.arrays_overlap(k["common"], m["common"])))

    return F.aggregate(F.reverse(F.array_sort(matches)), F.slice(matches, 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: rival(k, m)), kept).otherwise(F.concat(kept, F.array(m))))


def find_licenses(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and license whose notice it holds to at least four fifths.

    Returns the id, ``license``, ``contained`` (the largest share of a notice's
    five-word shingles found close together) and ``word`` (where it starts,
    counted from 0). Where notices match the same words, only the one that
    explains most of them counts. ``notices`` has ``license`` and ``text``; it is
    a curated list that must fit the driver. Notices of fewer than five words must
    stand in the text as they are. Nulls and empty texts match nothing. Rows that
    share an id count as one document; rows without an id are left out, since the
    result names documents. An empty table gives an empty result, and other columns are
    ignored.
    """
    whole = F.array_distinct(F.slice(_shingles(F.col("words")), 1, F.greatest(F.lit(0), F.size("words") - WORDS + 1)))
    rows = (notices.where("license IS NOT NULL").select("license", _words("text").alias("words")).where("words[0] != ''")
            .select("license", "words", whole.alias("notice")).withColumn("bands", _bands(F.col("notice"))).collect())
    long, short = [r for r in rows if r["notice"]], [r for r in rows if not r["notice"]]
    marks = sorted({b["shingle"] for r in long for b in r["bands"]})
    anchors = sorted({r["words"][_anchor(r["words"])] for r in short})

    def around(words: Column) -> Column:
        found = F.filter(F.transform(words, lambda w, i: F.when(w.isin(anchors), i)), lambda i: i.isNotNull())
        return F.when(F.arrays_overlap(words, F.lit(anchors).cast("array<string>")), F.transform(found, lambda i: F.struct(
            i.alias("at"), F.get(words, i).alias("anchor"),
            F.array(*[F.get(words, i + k) for k in range(2 - WORDS, WORDS - 1)]).alias("around"))))

    def scan(words: Column) -> Column:
        return _once(_shingles(words), lambda s: F.struct(
            s.alias("shingles"), F.filter(s, lambda x: x.isin(marks)).alias("hits"), around(words).alias("anchors")))

    # exploding keeps the filter from being computed apart from what it filters
    held = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.explode(F.filter(
                F.transform(F.array(_words(text_col)), scan),
                lambda s: (F.size(s["hits"]) > 0) | s["anchors"].isNotNull())).alias("s")).select("id", "s.*"))
    found = _long_matches(held, long).unionByName(_short_matches(held, short))
    best = found.groupBy("id").agg(F.collect_set(F.struct(
        "words", "contained", "word", "end", "license", "common")).alias("m")).select("id", F.explode(_unrivalled(F.col("m"))).alias("m"))
    return (best.groupBy("id", "m.license").agg(F.max("m.contained").alias("contained"), F.min("m.word").alias("word"))
            .withColumnRenamed("id", id_col))
