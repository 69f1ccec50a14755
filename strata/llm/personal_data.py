"""Personal data in texts: known formats, and identifiers found by context.

Four formats are known: e-mail addresses, IPv4 addresses, payment cards and
phone numbers.  They seed a search for identifiers without a known format,
such as account numbers or access keys.  Every token with a digit or an at
sign is an instance, and the word before it is a pattern.  Where most instances
of a pattern are known identifiers, the others count as identifiers too, and
these in turn support further patterns.  Once no pattern is added, the
instances of the patterns found are reported.

Everything is a DataFrame expression; matches keep their positions by adding
up the lengths of the text between and inside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import restored, set_aside
from strata.session import cut
from strata.sources.tables import read_table

# Matches start only where a run of their characters starts or the last match
# ended, and repetitions are possessive, so that a text of one long run takes
# linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
#: An instance: a token of at least six characters with a digit or an at sign.
INSTANCE = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S{6,}+"
KINDS = ("email", "ip", "card", "phone")
FOUND = "context"

#: Share of identifiers and distinct instances that a pattern needs.
CONFIDENCE, SUPPORT = 0.5, 5
#: Matches that one fold handles.
BLOCK = 256


def _only_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check digit of payment cards."""
    def worth(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 1, F.when(n > 4, 2 * n - 9).otherwise(2 * n)).otherwise(n)

    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(F.transform(each, worth), F.lit(0), lambda a, x: a + x) % 10 == 0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items`` in arrays of up to ``BLOCK``.  A fold copies its result at every
    step, so folding within blocks keeps long texts linear."""
    return _with(items, lambda x: F.transform(
        F.sequence(F.lit(0), ((F.size(x) - 1) / BLOCK).cast("int")), lambda i: F.slice(x, i * BLOCK + 1, BLOCK)))


def _fold_blocks(items: Column, kind: str, fold: Callable[[Column, Column], Column],
                 end: Callable[[Column, Column], Column]) -> Column:
    """``fold(block, at)`` of every block as an array of ``kind``; ``at`` is the
    position that ``end(block, at)`` gives for the block before, 0 at first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
    return F.aggregate(_blocks(items), start, lambda s, block: F.struct(
        end(block, s["at"]).alias("at"), F.concat(s["out"], F.array(fold(block, s["at"]))).alias("out")), lambda s: s["out"])


def spans(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, found, before>>`` of all leftmost matches.

    Positions count code points and ends are exclusive; ``before`` is the text
    between the last match and this one.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda p, m: F.struct(p.alias("p"), m.alias("m")))
    kind = "array<struct<start:int,end:int,found:string,before:string>>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["p"])
        end = start + F.length(piece["m"])
        one = F.struct(start.alias("start"), end.alias("end"), piece["m"].alias("found"), piece["p"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    def fold(block: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(kind).alias("out"))
        return F.aggregate(block, start, add, lambda s: s["out"])

    def end(block: Column, at: Column) -> Column:
        return F.aggregate(block, at, lambda a, x: a + F.length(x["p"]) + F.length(x["m"]))

    return F.flatten(_fold_blocks(F.filter(pieces, lambda x: x["m"].isNotNull()), kind, fold, end))


def _known(text: Column) -> dict[str, Column]:
    """Valid matches of each format as ``array<struct<start, end>>``."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def of(needs: Column, pattern: str, valid) -> Column:
        kept = F.filter(spans(text, pattern), lambda x: valid(x["found"]))
        return F.when(needs, F.transform(kept, lambda x: F.struct(x["start"], x["end"]))).otherwise(none)

    def card(m: Column) -> Column:
        digits = _only_digits(m)
        return F.when(F.length(digits) <= 19, _passes_luhn(digits)).otherwise(False)

    return {
        "email": of(text.contains("@"), EMAIL, lambda m: F.lit(True)),
        "ip": of(text.rlike(r"[0-9]\.[0-9]"), IP, lambda m: m.rlike(IP_PARTS)),
        "card": of(text.rlike(CARD), CARD, card),
        "phone": of(text.contains("+"), PHONE, lambda m: F.length(_only_digits(m)).between(9, 15)),
    }


def _text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), F.reverse(text)).alias("k2")]


def _pattern(before: Column) -> Column:
    """The last word before an instance, with digits made alike."""
    word = F.reverse(F.regexp_extract(F.reverse(before), r"^\s*+(\S++)", 1))
    return F.regexp_replace(F.lower(word), "[0-9]+", "0")


def _instances(docs: DataFrame) -> DataFrame:
    """One row per text and instance: position, pattern and whether a known
    format covers part of it.  Equal texts count once."""
    text = F.col("text")
    rows = (docs.filter(text.rlike("[0-9@]")).select(*_text_key(text), "text")
                .select("k1", "k2", spans(text, INSTANCE).alias("i"), F.concat(*_known(text).values()).alias("known")))
    overlaps = lambda k, start, end: (k["start"] < end) & (start < k["end"])

    def judge(block: Column, known: Column) -> Column:
        around = F.filter(known, lambda k: overlaps(k, block[0]["start"], F.element_at(block, -1)["end"]))
        return _with(around, lambda near: F.transform(block, lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.xxhash64(x["found"]).alias("instance"),
            _pattern(x["before"]).alias("pattern"),
            F.exists(near, lambda k: overlaps(k, x["start"], x["end"])).alias("seed"))))

    light = rows.filter(F.size("i") > 0).select("k1", "k2", _with(F.col("known"), lambda known: F.flatten(
        F.transform(_blocks(F.col("i")), lambda block: judge(block, known)))).alias("i"))
    once = light.groupBy("k1", "k2").agg(F.first("i").alias("i"))
    return once.select("k1", "k2", F.explode_outer("i").alias("x")).select("k1", "k2", "x.*").filter("start is not null")


def confident_patterns(instances: DataFrame) -> DataFrame:
    """``(pattern)``: patterns whose distinct instances are mostly identifiers.

    An instance is an identifier if it is a seed or stands after a pattern that
    was found before.  A pattern is thus judged by seeds and by other patterns
    only, never by its own instances, however many rounds there are.
    """
    edges = cut(instances.filter("pattern != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    known = cut(edges.filter("seed").select("instance").distinct())
    before = 0
    while True:
        judged = edges.join(known.withColumn("known", F.lit(1.0)), "instance", "left").groupBy("pattern").agg(
            F.avg(F.coalesce("known", F.lit(0.0))).alias("c"), F.count(F.lit(1)).alias("n"))
        patterns = cut(judged.filter((F.col("c") >= CONFIDENCE) & (F.col("n") >= SUPPORT)).select("pattern"))
        found = patterns.count()
        if found == before:  # patterns are only ever added
            return patterns
        before = found
        known = cut(known.union(edges.join(patterns, "pattern").select("instance")).distinct())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``email``, ``ip``, ``card``, ``phone`` and
    ``context``: spans of code points as ``array<struct<start, end>>``.

    ``context`` holds identifiers without a known format that stand after
    words which mostly lead to personal data.  Null and empty texts have no
    spans.  Spans depend on the text alone, so repeated rows, and rows without
    an id, each get theirs.  The new columns replace columns of the same name.
    """
    instances = cut(_instances(docs.select("text")))
    patterns = confident_patterns(instances)
    found = (instances.filter("not seed").join(patterns, "pattern").groupBy("k1", "k2")
                      .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_found")))
    found = cut(found)
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int>>")
    names = [c for c in docs.columns if c not in (*KINDS, FOUND)]
    known = docs.select(*names, *(c.alias(k) for k, c in _known(text).items()), F.struct(*_text_key(text)).alias("_key"))
    same = (F.col("_key.k1") == found["k1"]) & (F.col("_key.k2") == found["k2"])
    return (known.join(found, same, "left")
                 .select(*names, *KINDS, F.coalesce("_found", none).alias(FOUND)))


def _named(kind: str) -> Column:
    """The spans of one kind with its name."""
    return F.transform(kind, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as
    ``[email]``; where spans overlap, the earliest start names the whole.

    ``n_chars`` follows the new text; documents without spans stay as they are.
    """
    aside = set_aside(docs.columns, (*KINDS, FOUND))
    marked = find_personal_data(docs.withColumnsRenamed(aside))
    every = F.array_sort(F.concat(*(_named(k) for k in (*KINDS, FOUND))))
    last = lambda block, at: F.greatest(at, F.array_max(F.transform(block, lambda x: x["end"])))

    def fold(block: Column, first: Column) -> Column:
        def add(part: Column, s: Column, x: Column) -> Column:
            kept = F.substring(part, s["at"] - first + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
            label = F.when(x["start"] >= s["at"], F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise("")
            return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["out"], kept, label).alias("out"))

        part = F.substring(F.col("text"), first + 1, last(block, first) - first)
        start = F.struct(first.alias("at"), F.lit("").alias("out"))
        return _with(part, lambda p: F.aggregate(block, start, lambda s, x: add(p, s, x), lambda s: s["out"]))

    masked = F.array_join(_fold_blocks(F.col("_spans"), "string", fold, last), "")
    rest = F.substring(F.col("text"), last(F.col("_spans"), F.lit(0)) + 1, F.length("text"))
    hit = F.size("_spans") > 0
    new = marked.withColumn("_spans", every).withColumn("_new", F.when(hit, F.concat(masked, rest)))
    return new.withColumns({"text": F.coalesce("_new", "text"),
                            "n_chars": F.when(hit, F.length("_new").cast("long")).otherwise(F.col("n_chars"))}
                           ).select(*restored(docs.columns, aside))


def _listed(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    every = F.concat(*(_named(k) for k in kinds))
    return F.array_join(F.transform(every, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest and all spans."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(_listed(KINDS), 256).alias("base_sha256"), _listed((*KINDS, FOUND)).alias("spans"))
