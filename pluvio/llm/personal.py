"""Personal data: identifiers by pattern, and further ones by bootstrapped contexts.

Emails, IP addresses, payment cards and phone numbers are found by their form. These
seeds then teach the patterns they stand in: labels ("mobile: _"), the words on both
sides ("call _ after") and the two words in front ("reachable at _"). Patterns and the
values in them form a graph; confidence flows from seeds to patterns and from patterns
to values for a few rounds, and a pattern that is sure enough marks the values of its
that no form would catch. Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import table
from pluvio.session import settled

KINDS = ("email", "ip", "card", "phone")
#: Stands, one for one, for a mark between two letters or digits, so that a whole run is one character class.
JOINT = "\ue000"
LABEL = r"(\p{L}[\p{L} ._-]{0,30}?)\s*[:=#]\s*[\"'(]?$"
#: The last two words in front of a value, and the first one behind it.
IN_FRONT = r"(?:(\p{L}+)\s+)?(\p{L}+)[\s\"'(]*$"
BEHIND = r"^[\s\"')]*(\p{L}+)"
#: What leads from one group of digits to the next of the same number: a mark, one space, brackets, or a spaced dash or slash.
GAP = r"(?:\)?[./-]?\(?(?=[0-9])|\)?\x20\(?(?=0\)|[0-9]{2})|\x20[/-]\x20(?=[0-9]{3}))"
#: Digits behind a number that begin something else: an IP address, a date, a time, or a word such as "2nd".
APART = r"[0-9]++(?:\.[0-9]++){3}|[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4}(?![0-9])|[0-9]++[\p{L}:]"
VALUE = rf"(?<![^\s:=#\"'(])[^\s0-9:=#\"'(]*+[0-9][^\s\"',;)]*+(?:(?<=[0-9]){GAP}(?!(?<=\x20)(?:{APART}))[0-9]++)*+"
#: A pattern needs this many different seeds behind it, and this confidence, to mark other values.
LEAST_SEEDS, CONFIDENCE, ROUNDS = 5, 0.8, 3


def no_spans() -> F.Column:
    return F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")


def _let(value: F.Column, body: Callable[[F.Column], F.Column]) -> F.Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def found(text: F.Column, pattern: str) -> F.Column:
    """All matches as an array of ``(start, end, value, before, after)``, from the leftmost on, without overlap.

    Positions count code points from 0; ``before`` and ``after`` hold up to 40 characters on either
    side, without other matches. They follow from the matches and the pieces between them.
    """
    size = lambda x: F.length(x["piece"]) + F.length(x["value"])

    def pairs(text: F.Column) -> F.Column:
        return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: _let(F.split(text, pattern, -1), lambda pieces: F.arrays_zip(
            F.slice(pieces, 1, F.size(values)).alias("piece"), values.alias("value"),
            F.transform(F.slice(pieces, 2, F.size(values)), lambda p: F.left(p, F.lit(40))).alias("after"))))

    def placed(pairs: F.Column, at: F.Column) -> F.Column:
        add = lambda done, x: F.struct((done["at"] + size(x)).alias("at"), F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(x["piece"])).alias("start"), (done["at"] + size(x)).alias("end"),
            x["value"].alias("value"), F.right(x["piece"], F.lit(40)).alias("before"), x["after"].alias("after")))).alias("spans"))
        return F.aggregate(pairs, F.struct(at.alias("at"), no_spans().alias("spans")), add, lambda done: done["spans"])

    # Appending to an array copies it. Groups of the square root of their number keep that cheap for many matches.
    def grouped(pairs: F.Column) -> F.Column:
        group = F.greatest(F.ceil(F.sqrt(F.size(pairs))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), group), lambda k: F.slice(pairs, k, group))

    def joined(groups: F.Column) -> F.Column:
        sizes = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda total, x: total + size(x)))
        begin = lambda sizes, k: F.aggregate(F.slice(sizes, F.lit(1), k), F.lit(0), lambda total, x: total + x)
        return _let(sizes, lambda sizes: F.flatten(F.transform(groups, lambda g, k: placed(g, begin(sizes, k)))))

    return _let(text, lambda text: _let(pairs(text), lambda pairs: _let(grouped(pairs), joined)))


def _luhn(digits: F.Column) -> F.Column:
    """Whether a string of digits passes the Luhn check."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(figures, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def identifiers(text: F.Column) -> dict[str, F.Column]:
    """Spans of each kind in a text, as arrays of ``(start, end, value, before, after)``.

    Every run is matched from its start only, and as one character class, so time stays in
    proportion to the text and the stack flat however long a run is.
    """
    plain = F.translate(text, JOINT, "\ue001")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", JOINT)
    spaced = F.regexp_replace(plain, r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    local = rf"A-Za-z0-9._%+{JOINT}-"
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    byte = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    only = lambda spans, test: F.filter(spans, lambda s: test(s["value"]))
    when = lambda sign, spans: F.when(text.contains(sign) if len(sign) == 1 else text.rlike(sign), spans).otherwise(no_spans())
    return {
        "email": when("@", found(dotted, rf"(?:\G|(?<![{local}]))[{local}]++@[A-Za-z0-9-]++{JOINT}[A-Za-z0-9{JOINT}-]*+")),
        "ip": when(r"[0-9]\.[0-9]", only(found(plain, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), lambda v: v.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))),
        "card": when("[0-9]", only(found(spaced, rf"(?<![0-9{JOINT}])[0-9][0-9{JOINT}]++"), lambda v: F.length(digits(v)).between(16, 19) & _luhn(digits(v)))),
        "phone": when("+", only(found(plain, r"\+[0-9][\x20().0-9-]+[0-9]"), lambda v: F.length(digits(v)).between(8, 15))),
    }


def _of_kind(kind: str, *fields: str) -> F.Column:
    """The spans in the column of a kind, as structs that begin with it."""
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), *[s[f].alias(f) for f in fields]))


def patterns(before: F.Column, after: F.Column) -> F.Column:
    """The patterns that a value between two texts stands in, as an array of strings with ``_`` in its place."""
    label, word, next_word = F.regexp_extract(before, LABEL, 1), F.regexp_extract(before, IN_FRONT, 2), F.regexp_extract(after, BEHIND, 1)
    first = F.regexp_extract(before, IN_FRONT, 1)
    return F.array_compact(F.array(
        F.when(label != "", F.lower(F.concat(label, F.lit(": _")))),
        F.when((word != "") & (next_word != ""), F.lower(F.concat_ws(" ", word, F.lit("_"), next_word))),
        F.when(first != "", F.lower(F.concat_ws(" ", first, word, F.lit("_"))))))


def values_in_patterns(text: F.Column) -> F.Column:
    """Values with a digit that stand in any pattern, as an array of ``(start, end, value, patterns)``."""
    spans = F.transform(found(text, VALUE), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                                                               patterns(s["before"], s["after"]).alias("patterns")))
    return F.filter(spans, lambda s: F.size(s["patterns"]) > 0)


def trusted_patterns(seeds: DataFrame, values: DataFrame) -> DataFrame:
    """Patterns that announce personal data: ``(pattern, kind, trust)``.

    ``seeds`` has ``pattern``, ``value`` and ``kind``; ``values`` has ``pattern`` and ``value`` of everything
    else in a pattern. A pattern's confidence for a kind is the mean confidence of its different values,
    a value's the best of its patterns' for that kind. Seeds are certain: of their own kind, and of no other.
    """
    sure = seeds.select("pattern", "value", F.col("kind").alias("own")).distinct()
    backed = settled(sure.groupBy("pattern", F.col("own").alias("kind")).agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS).drop("seeds"))
    is_own = (F.col("own") == F.col("kind")).cast("double")
    edges = settled(values.select("pattern", "value").distinct().join(backed, "pattern").select("pattern", "value", "kind", F.lit(0.0).alias("least"), F.lit(1.0).alias("most"))
                    .unionByName(sure.join(backed, "pattern").select("pattern", "value", "kind", is_own.alias("least"), is_own.alias("most"))))
    confidence = edges.groupBy("value", "kind").agg(F.max("least").alias("belief"))
    for _ in range(ROUNDS):
        trusted = edges.join(confidence, ["value", "kind"]).groupBy("pattern", "kind").agg(F.avg("belief").alias("trust"))
        confidence = (edges.join(trusted, ["pattern", "kind"]).groupBy("value", "kind")
                      .agg(F.max(F.least("most", F.greatest("least", F.col("trust") * 0.9))).alias("belief")))
    return trusted.where(F.col("trust") >= CONFIDENCE)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of each row: ``(doc_id, base, added)``, arrays of ``(kind, start, end)`` in the order of kinds, then places.

    ``base`` holds what its form gives away, ``added`` what a trusted pattern announces; they do not
    overlap. A null or empty text has none; repeated rows have theirs each; an empty table gives an
    empty result. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    spans = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), *[s.alias(k) for k, s in identifiers(text).items()],
                        F.when(text.rlike("[0-9]"), values_in_patterns(text)).alias("values"))
    spans = settled(spans)
    order = {k: n for n, k in enumerate(KINDS)}
    seeds = spans.select("row", F.explode(F.concat(*[_of_kind(k, "value", "before", "after") for k in KINDS])).alias("x"))
    seeds = seeds.select(F.col("x.kind").alias("kind"), F.translate(F.col("x.value"), JOINT, ".").alias("value"),
                         F.explode(patterns(F.col("x.before"), F.col("x.after"))).alias("pattern"))
    every = F.concat(*[F.transform(k, lambda s: F.struct(s["start"], s["end"])) for k in KINDS])
    apart = F.filter("values", lambda v: ~F.exists(every, lambda s: (s["start"] < v["end"]) & (v["start"] < s["end"])))
    others = settled(spans.where("size(values) > 0").select("row", F.explode(apart).alias("v")).select("row", "v.start", "v.end", "v.value", F.explode("v.patterns").alias("pattern")))
    kind_number = F.create_map(*[F.lit(x) for k, n in order.items() for x in (k, n)])
    added = (others.join(trusted_patterns(seeds, others), "pattern")
             .groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
             .groupBy(F.col("row").alias("r")).agg(F.array_sort(F.collect_list(F.struct(kind_number[F.col("kind")].alias("order"), "start", "end", "kind"))).alias("more")))
    base = F.concat(*[_of_kind(k, "start", "end") for k in KINDS])
    more = F.transform(F.coalesce("more", F.array().cast("array<struct<order:int,start:int,end:int,kind:string>>")), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.join(added, F.col("row") == F.col("r"), "left").select("doc_id", base.alias("base"), more.alias("added"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number of identifiers of each form in every document, a digest of their places, and all spans."""
    spans = personal_spans(table(spark, root, "documents"))
    written = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    of_kind = lambda kind: F.filter(F.concat("base", "added"), lambda s: s["kind"] == kind)
    both = F.concat(*[F.array_sort(of_kind(k)) for k in KINDS])
    return spans.select("doc_id", *[count(k) for k in KINDS], F.sha2(F.concat_ws(",", F.transform("base", written)), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform(both, written)).alias("spans"))
