"""Personal data in texts: fixed patterns, and identifiers found by the words before them.

Matches of the fixed patterns are the seeds. The words before them, with the shape of what follows, are
lexical patterns. A pattern is trusted if most of the different identifiers behind it are seeds
of one kind; what else stands behind it then becomes a seed too, and the patterns are scored again.
Only DataFrame functions are used, and each text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.rows import free_name
from memberlens.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
#: Matches don't start inside a run that the pattern would have taken from its start, and repeats are
#: possessive: both leave the matches as they are, but keep the time for long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must have for a match; quick to look up.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A run without white space, quotes and brackets that has a digit or an at sign; punctuation behind it is left.
EDGE = r"\s\"'<>()\[\]{},;|"
MENTION = rf"(?<![^{EDGE}])[^{EDGE}0-9@]*+[0-9@](?:[^{EDGE}]*[\p{{L}}0-9])?"
MIN_SEEDS, MIN_SHARE = 4, 0.7
RUN = 64  # elements of an array that are worked on together
MAX_ROUNDS = 200  # far more than chains of patterns and identifiers are long


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, even where a function for each element refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def runs(items: Column) -> Column:
    """An array cut into arrays of up to RUN elements; an empty one gives one empty run."""
    last = F.greatest(F.ceil(F.size(items) / RUN).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda r: F.slice(items, r * RUN + 1, F.lit(RUN)))


def carried(
    items: Column, step: Callable[[Column, Column], Column], kind: str, total: Callable[[Column], Column], add: Callable[[Column, Column], Column],
) -> Column:
    """For each element the struct ``step``(at, element) of type ``kind``, where ``at`` is the ``next`` of the struct before it.

    An array that grows element by element is copied each time. So elements are worked on in short runs, each of
    which starts where ``add`` has taken the ``total`` of the runs before it.
    """

    def one(done: Column, x: Column) -> Column:
        return bound(step(done["at"], x), lambda made: F.struct(made["next"].alias("at"), F.concat(done["out"], F.array(made)).alias("out")))

    def one_run(run: Column, at: Column) -> Column:
        return F.aggregate(run, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out")), one, lambda done: done["out"])

    first = F.array(F.lit(0))
    starts = lambda cut: F.aggregate(F.transform(cut, total), first, lambda done, n: F.concat(done, F.array(add(F.element_at(done, -1), n))))
    return bound(bound(items, runs), lambda cut: F.flatten(F.zip_with(cut, F.slice(starts(cut), F.lit(1), F.size(cut)), one_run)))


def located(text: Column, pattern: str) -> Column:
    """All matches with their positions in code points: array of (start, next, hit, gap), ``next`` being the end and gap the text before."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def place(at: Column, x: Column) -> Column:
        start = at + F.length(x["gap"])
        return F.struct(start.alias("start"), (start + F.length(x["hit"])).alias("next"), x["hit"].alias("hit"), x["gap"].alias("gap"))

    length = lambda run: F.aggregate(run, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["hit"]))
    return carried(pairs, place, "struct<start:int,next:int,hit:string,gap:string>", length, lambda a, b: a + b)


def passes_luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    values = F.transform(numbers, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def spans_of(text: Column, kind: str) -> Column:
    """Valid matches of one fixed pattern as (start, kind, end)."""
    order = F.lit(KINDS.index(kind))
    likely = F.contains(text, F.lit(NEEDS[kind])) & (F.lit(True) if kind == "email" else text.rlike("[0-9]"))
    hits = F.filter(located(text, PATTERNS[kind]), lambda x: valid(kind, x["hit"]))
    spans = F.transform(hits, lambda x: F.struct(x["start"].alias("start"), order.alias("kind"), x["next"].alias("end")))
    return F.when(likely, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def base_spans(text: Column) -> Column:
    """The fixed patterns' matches, by start and then by kind."""
    return F.array_sort(F.concat(*[spans_of(text, kind) for kind in KINDS]))


def mentions(text: Column) -> Column:
    """Identifier-like runs with up to two words before them and their shape."""
    before = lambda x: F.lower(F.trim(F.regexp_replace(F.regexp_extract(F.right(x["gap"], F.lit(60)), r"(?:\S+\s+)?\S+\s*$", 0), r"\s+", " ")))
    shape = lambda x: F.regexp_replace(F.regexp_replace(x["hit"], r"\p{L}+", "a"), "[0-9]", "9")
    found = F.transform(
        located(text, MENTION),
        lambda x: F.struct(x["start"].alias("start"), x["next"].alias("end"), x["hit"].alias("hit"), before(x).alias("before"), shape(x).alias("shape")),
    )
    kind = "array<struct<start:int,end:int,hit:string,before:string,shape:string>>"
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(kind))


def discover(found: DataFrame) -> DataFrame:
    """(_id, start, kind, end) of identifiers that only trusted patterns give away.

    ``found`` has _id, base and mentions. Works on the graph of distinct (pattern, identifier)
    pairs, which is scored with joins and sums until a round finds no further identifier.
    """
    touching = lambda start, end: lambda b: (b["start"] < end) & (b["end"] > start)
    near = lambda run: F.filter("base", touching(F.get(run, F.lit(0))["start"], F.element_at(run, -1)["end"]))
    together = F.transform(runs(F.col("mentions")), lambda run: F.struct(run.alias("run"), near(run).alias("base")))
    seed = F.get(F.filter("base", touching(F.col("m.start"), F.col("m.end"))), F.lit(0))
    places = (
        found.select("_id", F.inline(together))  # a mention meets the seeds of its run, not those of a whole long text
        .select("_id", "base", F.explode("run").alias("m"))
        .withColumn("seed", seed)
        .filter("seed IS NULL OR (seed.start = m.start AND seed.end = m.end)")  # parts of a seed are no identifiers
        .select("_id", "m.*", "seed.kind")
    )
    last = F.substring_index("before", " ", -1)
    pattern = F.array_distinct(F.array(F.concat_ws(" ", "before", "shape"), F.concat_ws(" ", last, "shape")))
    places = written(places.filter("before <> ''").withColumn("patterns", pattern), "mentions")
    edges = written(
        places.select(F.explode("patterns").alias("pattern"), "hit", "kind").groupBy("pattern", "hit").agg(F.min("kind").alias("kind")), "patterns"
    )
    for _ in range(MAX_ROUNDS):
        counts = [F.count_if(F.col("kind") == k).alias(f"n{k}") for k in range(len(KINDS))]
        scored = edges.groupBy("pattern").agg(F.count("*").alias("n"), *counts)
        best = F.greatest(*[F.struct(F.col(f"n{k}").alias("seeds"), F.lit(k).alias("learnt")) for k in range(len(KINDS))])
        trusted = scored.withColumn("best", best).filter((F.col("best.seeds") >= MIN_SEEDS) & (F.col("best.seeds") >= MIN_SHARE * F.col("n")))
        trusted = written(trusted.select("pattern", "best.learnt"), "trusted-patterns")
        known = written(edges.filter("kind IS NULL").join(trusted, "pattern").groupBy("hit").agg(F.min("learnt").alias("learnt")), "identifiers")
        if known.isEmpty():
            break
        edges = written(edges.join(known, "hit", "left").select("pattern", "hit", F.coalesce("kind", "learnt").alias("kind")), "patterns")
    else:
        raise RuntimeError(f"identifiers were still being found after {MAX_ROUNDS} rounds")
    fresh = places.filter("kind IS NULL").select("_id", "start", "end", "hit", F.explode("patterns").alias("pattern"))
    return fresh.join(trusted, "pattern").groupBy("_id", "start", "end").agg(F.min("learnt").alias("kind")).select("_id", "start", "kind", "end")


def keyed_spans(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: the id, ``_key`` of id and text, ``base`` and ``spans``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).alias("_row"), text.alias("_text"))
    key = F.xxhash64("_row", "_text").alias("_id")
    found = written(rows.select("_row", key, base_spans(F.col("_text")).alias("base"), mentions(F.col("_text")).alias("mentions")), "personal-data")
    extra = discover(found.filter(F.size("mentions") > 0).dropDuplicates(["_id"]))
    extra = extra.groupBy("_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra"))  # of one text
    spans = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "extra")))
    return found.join(extra, "_id", "left").select(F.col("_row").alias(id_col), F.col("_id").alias("_key"), "base", spans.alias("spans"))


def find_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``base`` (spans of the fixed patterns) and ``spans`` (with those discovered).

    Spans are arrays of (start, kind, end): code points, end exclusive, kind a position in KINDS.
    Null and empty texts have none; repeated rows and ids keep their rows.
    """
    return keyed_spans(df, id_col, text_col).drop("_key")


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def redact(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with every span of personal data replaced by its kind in angle brackets, such as <EMAIL>.

    Of overlapping spans the one that starts first counts; what a later one covers beyond it is replaced too. Rows, ids and other columns stay.
    """
    key_col, spans_col = free_name(df, "_key"), free_name(df, "_spans")
    found = keyed_spans(df, id_col, text_col).filter(F.size("spans") > 0).select(F.col("_key").alias(key_col), F.col("spans").alias(spans_col))
    found = found.dropDuplicates([key_col])
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    text = F.col(text_col)

    def piece(at: Column, s: Column) -> Column:
        """The text from ``at`` to a span, and what stands for the span; neither if an earlier span covers it."""
        fresh = s["end"] > at
        to, name = F.when(fresh, F.greatest(s["start"], at)).otherwise(at), F.when(fresh, F.get(names, s["kind"])).otherwise("")
        return F.struct(at.alias("from"), to.alias("to"), name.alias("name"), F.greatest(s["end"], at).alias("next"))

    def joined_run(run: Column) -> Column:
        first, last = F.get(run, F.lit(0))["from"], F.element_at(run, -1)["to"]
        part = lambda section: F.transform(run, lambda p: F.concat(F.substring(section, p["from"] - first + 1, p["to"] - p["from"]), p["name"]))
        return F.array_join(bound(F.substring(text, first + 1, last - first), part), "")

    end = lambda run: F.coalesce(F.array_max(F.transform(run, lambda s: s["end"])), F.lit(0))
    pieces = carried(F.col(spans_col), piece, "struct<from:int,to:int,name:string,next:int>", end, F.greatest)
    rest = lambda p: F.substring(text, F.element_at(p, -1)["next"] + 1, F.length(text))
    clean = bound(pieces, lambda p: F.concat(F.array_join(F.transform(runs(p), joined_run), ""), rest(p)))
    key = F.xxhash64(F.col(id_col), F.coalesce(text, F.lit("")))
    joined = df.join(written(found, "redactions"), key == F.col(key_col), "left")
    return joined.withColumn(text_col, F.when(F.col(spans_col).isNull(), text).otherwise(clean)).select(*df.columns)
