"""Finds secrets in texts: an expression proposes strings, a random forest drops the false ones.

The forest judges a string by its length, the transitions between its characters, how far a
dictionary covers it, whether it is part of a path, and the words beside it.  It learns from
labelled findings.  Everything runs as column expressions and Spark's own forest, so no row
leaves the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeflow.llm.places import placed

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
# A value of four characters or more that a secret's name and an assignment stand directly before: all between
# quotes (unless a long string stands among other words there), else up to white space, a quote, the next
# parameter of an address or closing punctuation.  The first two conditions only save time.
ASSIGNED = (
    r"""(?<=[=:> \t"'`])(?<=[=:>][ \t]{0,4}["'`]?)"""
    r"""(?<=(?i:secret|token|passw(?:or)?d|passphrase|pwd|(?:api|access|private)[ _.-]?key|credential|auth(?!or(?!iz)))"""
    r"""[\w.-]{0,16}["'`\])]{0,2}[ \t]{0,4}(?:[=:]{1,3}|[=-]>)[ \t]{0,4}["'`]?)(?:"""
    + "".join(rf"(?<={q})(?![A-Za-z0-9+/_-]{{16,}}+={{0,2}}\s|[^{q}\r\n]*\s[A-Za-z0-9+/_-]{{16}})[^{q}\r\n]{{4,}}+(?={q})|" for q in "\"'`")
    + r"""(?![=:>])(?:(?!&\w+=|[,;.)\]}>]{1,3}(?:[\s"'`]|$))[^\s"'`]){4,}+)""")
PROPOSED = f"{ASSIGNED}|{CANDIDATE}"
NEAR = 40  # characters on each side in which words count
SAMPLE_ROWS = 8_000  # labelled findings that a forest learns from, at most
DICTIONARY_WORDS = 20_000  # the most frequent words of four letters or more
ACCEPTED = 0.5

SECRET_WORDS = r"(?i)secret|token|passw|pwd|api.?key|access.?key|credential|auth|bearer|private"
DIGEST_WORDS = r"(?i)commit|sha-?[0-9]|md5|checksum|digest|revision|etag|hash|integrity"
CLASS_CHANGE = r"(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])"


@dataclass(frozen=True)
class SecretForest:
    """A fitted forest with the dictionary and the letter transitions that its features need."""

    words: list[str]
    transitions: list[float]
    model: PipelineModel


def candidates(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per string that may be a secret: unbroken ones of 16 characters or more, and values
    of four or more, also with punctuation, that are assigned to a secret's name.

    Columns: ``row`` (the document's columns), ``start`` and ``end`` in characters, ``found``, and
    the text ``before`` and ``after`` it.  Null and empty texts have none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct("*")
    rows = docs.select(row.alias("row"), docs[text].cast("string").alias("text"))
    rows = rows.withColumn("matches", F.regexp_extract_all("text", F.lit(PROPOSED), F.lit(0))).where(F.size("matches") > 0)
    rows = rows.select("row", "matches", F.split("text", PROPOSED, -1).alias("gaps"))

    rows = rows.withColumn("starts", F.transform(placed(F.col("matches"), F.col("gaps")), lambda place: place["start"]))
    # a name before an assignment can be a match itself
    before = lambda i: F.concat(F.coalesce(F.get("gaps", i - 1), F.lit("")), F.coalesce(F.get("matches", i - 1), F.lit("")), F.get("gaps", i))
    spans = F.transform("starts", lambda start, i: F.struct(
        start.alias("start"), (start + F.length(F.get("matches", i))).alias("end"), F.get("matches", i).alias("found"),
        F.right(before(i), F.lit(NEAR)).alias("before"), F.left(F.get("gaps", i + 1), F.lit(NEAR)).alias("after")))
    return rows.select("row", F.inline(spans))


def share(pattern: str) -> Column:
    return F.regexp_count("found", F.lit(pattern)) / F.length("found")


def familiarity(transitions: list[float]) -> Column:
    """Mean weight of the transitions from letter to letter; pairs with other characters weigh nothing."""
    codes = F.transform(F.split(F.lower("found"), ""), lambda c: F.ascii(c) - 97)
    letter = lambda code: code.between(0, 25)
    weights = F.zip_with(codes, F.slice(codes, 2, F.length("found")), lambda a, b: F.when(
        letter(a) & letter(b), F.get(F.array(*map(F.lit, transitions)), a * 26 + b)).otherwise(0.0))
    return F.aggregate(weights, F.lit(0.0), lambda total, w: total + w) / F.length("found")


def any_word(words: list[str]) -> str:
    """An expression for the longest of the words at a place, which tries each letter once."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def expression(node: dict) -> str:
        ways = [letter + expression(below) for letter, below in sorted(node.items()) if letter]
        if not ways:
            return ""
        return ways[0] if len(ways) == 1 and "" not in node else f"(?:{'|'.join(ways)}){'?' if '' in node else ''}"

    return expression(tree) or "(?!)"


def features(words: list[str], transitions: list[float]) -> dict[str, Column]:
    """What the forest knows of a string; each is a number and never null."""
    known = "(?i)" + any_word(words)
    flag = lambda condition: condition.cast("double")
    return {
        "length": F.length("found").cast("double"),
        "class_changes": share(CLASS_CHANGE),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "letter_transitions": familiarity(transitions),
        "dictionary": 1 - F.length(F.regexp_replace("found", known, "")) / F.length("found"),
        "slashes": share("/"),
        "joints": share("[_-]"),
        "symbols": share("[^A-Za-z0-9+/_-]"),
        "reference": flag(F.col("found").rlike(r"^[$<{%*]|[(\[{]|^[A-Za-z_]+\.[A-Za-z_.]+$")),
        "in_path": flag(F.col("before").rlike(r"[./\\~:]$") | F.col("after").rlike(r"^(?:[/\\]|\.[a-z])")),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"'`]?$")),
        "secret_words": flag(F.col("before").rlike(SECRET_WORDS)),
        "digest_words": flag(F.col("before").rlike(DIGEST_WORDS)),
    }


def with_features(found: DataFrame, words: list[str], transitions: list[float]) -> DataFrame:
    columns = features(words, transitions)
    return found.select("*", F.struct(*[c.alias(name) for name, c in columns.items()]).alias("traits")).select(
        "*", *[F.col(f"traits.{name}").alias(f"trait_{name}") for name in columns]).drop("traits")


def letter_transitions(words: DataFrame) -> list[float]:
    """For each pair of letters, how much likelier the second follows the first than by chance, in bits."""
    pairs = words.where(F.length("word") > 1).select("n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("pair"))
    counts = {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    letters = [chr(97 + i) for i in range(26)]
    after = {a: sum(counts.get(a + b, 0) for b in letters) for a in letters}
    return [math.log2(26 * (counts.get(a + b, 0) + 1) / (after[a] + 26)) for a in letters for b in letters]


def least_count(words: DataFrame, number: int) -> int:
    """A count ``n`` that the ``number`` most frequent words reach, and few others.

    So few words are left to sort, however many there are.  The counts are put into steps of an
    eighth of a doubling, of which there are about 500 at most.
    """
    step = F.floor(F.log2("n") * 8)
    above = 0
    for r in words.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        above += r["words"]
        if above >= number:
            return r["n"]
    return 0


def language(docs: DataFrame, text: str | Column = "text") -> tuple[list[str], list[float]]:
    """The dictionary and the letter transitions of all texts.

    Words that touch digits or signs of encoded strings are left out, so that secrets add nothing.
    """
    column = docs[text] if isinstance(text, str) else text
    words = docs.select(F.explode(F.split(F.lower(column.cast("string")), r"[^\p{L}0-9+/_=]+")).alias("word"))
    words = words.where(F.col("word").rlike("^[a-z]{1,40}$")).groupBy("word").agg(F.count("*").alias("n")).persist()
    long = words.where(F.length("word") >= 4)
    common = long.where(F.col("n") >= least_count(long, DICTIONARY_WORDS)).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS)
    found = [r["word"] for r in common.collect()], letter_transitions(words)
    words.unpersist()
    return found


def fit_secrets(labelled: DataFrame, known_language: tuple[list[str], list[float]] | None = None) -> SecretForest:
    """A forest fitted on findings with ``found``, the text ``before`` and ``after``, and ``secret`` (0 or 1).

    At most ``SAMPLE_ROWS`` of them count, in order of a hash, so the choice is the same at each
    run.  Rows without a string or a label are left out; both labels must occur.  The dictionary
    and the letter transitions are ``known_language``, best the ``language`` of all documents;
    without it they come from the text beside all labelled findings.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = labelled.where((F.length("found") > 0) & F.col("secret").isNotNull()).select(
        "found", text("before"), text("after"), F.col("secret").cast("double").alias("secret"))
    sample = rows.orderBy(F.xxhash64("found", "before", "after"), "found", "before", "after", "secret").limit(SAMPLE_ROWS).persist()
    dictionary, transitions = known_language or language(rows, F.concat_ws(" ", "before", "after"))
    known = with_features(sample, dictionary, transitions)
    vector = VectorAssembler(inputCols=[c for c in known.columns if c.startswith("trait_")], outputCol="trait_vector")
    forest = RandomForestClassifier(featuresCol="trait_vector", labelCol="secret", numTrees=40, maxDepth=8, seed=7)
    model = PipelineModel([vector, forest.fit(vector.transform(known))])
    sample.unpersist()
    return SecretForest(dictionary, transitions, model)


def score_candidates(found: DataFrame, forest: SecretForest) -> DataFrame:
    """``found`` with ``score``, the probability that the string is a secret."""
    judged = forest.model.transform(with_features(found, forest.words, forest.transitions))
    return judged.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, forest: SecretForest, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The secrets in ``docs``: the ``candidates`` that score ``ACCEPTED`` or more.

    Repeated rows are judged each; documents without a secret have no row.
    """
    return score_candidates(candidates(docs, text, keep), forest).where(F.col("score") >= ACCEPTED)


def document_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every string in ``docs`` that may be a secret, with its place and the judgement of a forest.

    The forest learns from ``labelled`` (see ``fit_secrets``) and knows the language of all ``docs``.
    """
    forest = fit_secrets(labelled, language(docs))
    return score_candidates(candidates(docs, keep=["doc_id"]), forest).select(
        "row.doc_id", "start", "end", "score", (F.col("score") >= ACCEPTED).alias("secret"))
