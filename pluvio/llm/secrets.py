"""Secret scanning: a broad search for candidates, then a random forest that removes false positives.

Candidates are long unbroken runs with a digit in them, values assigned to a name,
published formats of credentials, and private-key blocks. The forest judges each by its length, its character
transitions, how much of it dictionary words cover, where the document came from
and the words beside it. Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import table
from pluvio.session import broadcast_if_small, settled

RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}"
ASSIGNED = r"[:=][ \t]*[\"']?([^\s\"']{8,})"
#: A private key, up to its END line and never over another BEGIN line.
KEY_BLOCK = (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:(?!-----(?:BEGIN|END) )[\s\S])*+"
             r"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----")
#: Published formats of credentials.
KNOWN_FORMATS = "|".join((r"(?:AKIA|ASIA)[A-Z0-9]{16}", r"gh[pousr]_[A-Za-z0-9]{36,}", r"xox[abprs]-[A-Za-z0-9-]{10,}",
                          r"sk_(?:live|test)_[A-Za-z0-9]{16,}", r"AIza[A-Za-z0-9_\-]{35}"))
KNOWN = rf"(?<![A-Za-z0-9])(?:{KNOWN_FORMATS})(?![A-Za-z0-9])"
#: Names that a credential is assigned to, and names of other long codes.
CREDENTIAL_NAMES = r"(?i)(pass(word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|auth|credentials?)\W{0,5}$"
HARMLESS_NAMES = r"(?i)(sha\d*|md5|checksum|commit|digest|isbn|uuid|version|order|invoice|card|account)\W{0,5}$"
CONTEXT = 40  # characters read on either side
#: Bounds on what the forest is fitted on: findings of each label, and dictionary words.
SAMPLE_FINDINGS = 20_000
DICTIONARY_WORDS = 400
MASK = "[SECRET]"
FEATURES = ("length", "digit_share", "upper_share", "transitions", "kinds", "dictionary", "path_depth", "path_code",
            "named_credential", "named_harmless", "assigned", "quoted", "words_before", "known_format")


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of 4 to 12 letters in all documents."""
    found = (docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where(F.length("word").between(4, 12)).groupBy("word").count())
    return [r["word"] for r in found.orderBy(F.desc("count"), "word").limit(words).collect()]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every distinct candidate of every text, with each of its surroundings: ``(row, doc_id, path, secret, start, times, before, after)``.

    ``start`` counts characters from 0 to its first occurrence. Occurrences inside a longer
    code count only where there are no others. A null or empty text has no candidates;
    repeated rows have theirs each, told apart by ``row``.
    """
    text = F.col("text")
    found = F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)),
                                      F.regexp_extract_all(text, F.lit(KEY_BLOCK), F.lit(0)), F.regexp_extract_all(text, F.lit(KNOWN), F.lit(0))))
    literal = F.concat(F.lit(r"\Q"), F.replace("secret", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    split = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(path).alias("path"), "text", F.explode(found).alias("secret"))
             .select("row", "doc_id", "path", "secret", F.split("text", literal, -1).alias("pieces")))
    width = F.lit(CONTEXT)
    reach = CONTEXT // 8 + 1  # pieces that the context can touch, as a candidate has 8 characters or more
    ends, begins = F.transform("pieces", lambda p: F.right(p, width)), F.transform("pieces", lambda p: F.left(p, width))
    placed = split.select("row", "doc_id", "path", "secret", F.length(F.col("pieces")[0]).cast("long").alias("start"), (F.size("pieces") - 1).cast("long").alias("times"),
                          ends.alias("ends"), begins.alias("begins"), F.right("secret", width).alias("tail"), F.left("secret", width).alias("head"))
    near = F.transform(F.slice("ends", F.lit(1), F.size("ends") - 1), lambda _, k: F.struct(
        F.right(F.call_function("array_join", F.slice("ends", F.greatest(k + 2 - reach, F.lit(1)), F.least(k + 1, F.lit(reach))), F.col("tail")), width).alias("before"),
        F.left(F.call_function("array_join", F.slice("begins", k + 2, F.lit(reach)), F.col("head")), width).alias("after")))
    places = placed.select("row", "doc_id", "path", "secret", "start", "times", F.array_distinct(near).alias("near"))
    whole = F.filter("near", lambda n: ~n["before"].rlike(r"[A-Za-z0-9+/_\-]$") & (~n["after"].rlike(r"^[A-Za-z0-9+/_\-]") | F.col("secret").endswith("=")))
    return (places.withColumn("whole", whole).withColumn("near", F.explode(F.when(F.size("whole") > 0, F.col("whole")).otherwise(F.col("near"))))
            .select("row", "doc_id", "path", "secret", "start", "times", "near.before", "near.after"))


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's features as numeric columns."""
    secret, size = F.col("secret"), F.length("secret")
    share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / size
    words = F.regexp_replace(F.lower(secret), "|".join(dictionary) or "$^", "")
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    source = F.coalesce("path", F.lit(""))
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"), "digit_share": share("[0-9]"), "upper_share": share("[A-Z]"),
        "transitions": share(changes), "dictionary": 1 - F.length(words) / size,
        "kinds": sum((secret.rlike(p).cast("double") for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")), F.lit(0.0)),
        "path_depth": F.regexp_count(source, F.lit("/")).cast("double"), "path_code": F.pmod(F.xxhash64(source), F.lit(16)).cast("double"),
        "named_credential": F.col("before").rlike(CREDENTIAL_NAMES).cast("double"), "named_harmless": F.col("before").rlike(HARMLESS_NAMES).cast("double"),
        "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"), "quoted": F.col("before").rlike("[\"']$").cast("double"),
        "words_before": F.regexp_count("before", F.lit(r"\p{L}{2,}")).cast("double"), "known_format": of_known_format().cast("double")})


def of_known_format() -> F.Column:
    return F.col("secret").rlike(rf"^(?:{KNOWN_FORMATS})$|^-----BEGIN ")


def presumed_label() -> F.Column:
    """What a finding's format and name say of it; null where they leave it open.

    1 for a published credential format, or letters and digits assigned to a credential's
    name; 0 for digits alone, letters alone, or a code named as something harmless.
    """
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Za-z]")
    return (F.when(of_known_format() | (F.col("before").rlike(CREDENTIAL_NAMES) & mixed), 1.0)
            .when(~mixed | F.col("before").rlike(HARMLESS_NAMES), 0.0))


def presumed_labels(found: DataFrame) -> DataFrame:
    """Labelled findings for corpora that nobody has reviewed: ``found`` with ``label``, without the undecided rows."""
    return found.withColumn("label", presumed_label()).where("label is not null")


def train(labelled: DataFrame, dictionary: list[str], findings: int = SAMPLE_FINDINGS) -> PipelineModel | None:
    """A forest fitted on about ``findings`` findings of each label, or all of a rarer one; None where there are fewer than two labels."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("secret", "doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for label, count in counts.items() for x in (label, findings / count)])[F.col("label")]
    rows = settled(described(labelled.where(draw < share), dictionary).select("label", *FEATURES))
    if rows.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=5, featureSubsetStrategy="sqrt")
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def judged(found: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """``found`` with ``score``, the forest's share of votes for a real secret.

    Without a forest the presumed label is the score, and what it leaves open scores 0.
    """
    if model is None:
        return found.withColumn("score", F.coalesce(presumed_label(), F.lit(0.0)))
    scored = model.transform(described(found, dictionary))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def scan(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """All candidates of ``docs`` with their ``score``, the highest of their occurrences; 0.5 and more counts as a secret.

    ``labelled`` holds reviewed findings, with the columns of ``candidates`` and ``label``.
    Without it, findings whose format or name settles the matter serve as labels, and
    those of a published format are secrets whatever the forest says.
    """
    found = settled(candidates(docs, path))
    dictionary = common_words(docs)
    scored = judged(found, train(presumed_labels(found) if labelled is None else labelled, dictionary), dictionary)
    if labelled is None:
        scored = scored.withColumn("score", F.when(of_known_format(), 1.0).otherwise(F.col("score")))
    return scored.groupBy("row", "doc_id", "path", "secret", "start", "times").agg(F.max("score").alias("score")).drop("row")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; other columns and all rows stay.

    ``n_chars``, where there is one, is counted anew for changed texts.
    """
    secrets = (scan(docs).where("score >= 0.5").groupBy(F.col("doc_id").alias("_found_in"))
               .agg(F.sort_array(F.collect_set(F.struct((-F.length("secret")).alias("order"), "secret"))).alias("_secrets")))
    joined = docs.join(broadcast_if_small(secrets, 50_000), docs["doc_id"] == F.col("_found_in"), "left")
    clean = F.aggregate("_secrets", F.col("text"), lambda text, s: F.replace(text, s["secret"], F.lit(MASK)))
    changed = {"text": F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length(clean)).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changed).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate found in the documents, where it stands, and whether it is judged a secret.

    Secrets are shown by their first four characters and a digest only.
    """
    found = scan(table(spark, root, "documents"))
    return found.select("doc_id", "start", F.length("secret").cast("long").alias("length"), "times", F.left("secret", F.lit(4)).alias("begins"),
                        F.sha2("secret", 256).alias("secret_sha256"), "score", (F.col("score") >= 0.5).alias("is_secret"))
