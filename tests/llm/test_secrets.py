"""Secret scan: places against Python's expressions, and accuracy on findings not learned from.

All credentials are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from hazeflow.llm.secrets import (CANDIDATE, any_word, candidates, document_secrets, find_secrets, fit_secrets, language,
                                  least_count, score_candidates)
from tests.llm.rows import SCHEMA, documents, prose

SECRET = hashlib.sha1(b"made up").hexdigest()
TEXTS = ["", None, "short token = abc", f'a é😀 token = "{SECRET}" and on', f"fixed in commit {SECRET} today",
         f"{SECRET}= {SECRET}==={SECRET}", "donaudampfschifffahrtsgesellschaft", "x" * 100_000,
         f'token = "{SECRET}"\n' * 500, prose(3, 4000) + f' token = "{SECRET}"']


def finding(seed):
    """A made-up secret or something that looks alike."""
    pick = random.Random(seed)
    digest = hashlib.sha256(str(seed).encode()).hexdigest()[:pick.choice([24, 40, 64])]
    words = "".join(re.findall("[A-Za-z]+", prose(seed, 30)))[:pick.randint(16, 40)]
    around = prose(seed + 1, 8)
    before, found, after, secret = pick.choice([
        ('token = "', digest, '"', 1), ("password: ", digest, " ", 1),
        ("commit ", digest, " ", 0), ("checksum ", digest, " ", 0), ("", words, " ", 0), ("/usr/lib/", words, ".so ", 0)])
    return around + " " + before, found, after + around, secret


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [finding(seed) for seed in range(900)]
    odd = [(None, None, None, 1), (None, "", "", None), (None, finding(1)[1], None, None)]
    return spark.createDataFrame([*rows, *odd], "before string, found string, after string, secret int").withColumn(
        "held_out", F.crc32(F.coalesce("found", F.lit(""))) % 3 == 0)


@pytest.fixture(scope="module")
def forest(labelled):
    return fit_secrets(labelled.where("not held_out"))


def test_accuracy_on_findings_not_learned_from(labelled, forest):
    rows = score_candidates(labelled.where("held_out and secret is not null and found <> ''"), forest).collect()
    assert len(rows) > 200
    assert sum((r["score"] >= 0.5) == r["secret"] for r in rows) >= 0.95 * len(rows)


def test_places_match_the_plain_expression(spark):
    docs = documents(spark, TEXTS)
    found = sorted((r["text"], r["start"], r["end"], r["found"]) for r in
                   candidates(docs).select("row.text", "start", "end", "found").collect())
    repeated = [*TEXTS, TEXTS[0], TEXTS[-1]]
    pattern = re.compile(CANDIDATE)
    assert found == sorted((t, m.start(), m.end(), m[0]) for t in repeated for m in pattern.finditer(t or ""))


def test_short_values_behind_a_secrets_name(spark):
    """Made-up passwords, also with punctuation, and where they end."""
    expected = {
        "password=hunter2": ["hunter2"], "pwd: 'Tr0ub4dor&3!x'": ["Tr0ub4dor&3!x"], '{"api_key": "a-b.c", "user": "someone"}': ["a-b.c"],
        "?token=ab12&user=someone": ["ab12"], "(password = s3cr;t!).": ["s3cr;t!"], "passphrase: 'four made up words'": ["four made up words"],
        "author: someone": [], "user=someone": [], "password hunter2": [], "my_database_password=x9$yy": ["my_database_password=", "x9$yy"],
        f'auth = "Bearer {SECRET}"': ["Bearer", SECRET]}
    rows = candidates(spark.createDataFrame([(t,) for t in expected], "text string")).collect()
    found = {t: sorted((r["start"], r["found"]) for r in rows if r["row"]["text"] == t) for t in expected}
    assert {t: [f for _, f in fs] for t, fs in found.items()} == expected
    assert all(t[start:start + len(f)] == f for t, fs in found.items() for start, f in fs)
    assert next(r["before"] for r in rows if r["found"] == "x9$yy") == "my_database_password="


def test_few_words_are_left_to_sort(spark):
    words = spark.createDataFrame([(f"word{n}", n) for n in range(1, 3000)], "word string, n bigint")
    for number in (1, 10, 500, 2999):
        assert number <= words.where(F.col("n") >= least_count(words, number)).count() <= 1.6 * number + 300
    assert least_count(words, 5000) == 0 == least_count(words.limit(0), 10)


def test_judgement_of_all_candidates(spark, labelled):
    found = document_secrets(documents(spark, TEXTS), labelled.where("not held_out"))
    assert found.columns == ["doc_id", "start", "end", "score", "secret"]
    rows = found.where("doc_id in (3, 4)").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["end"] - r["start"], r["secret"]) for r in rows] == [(3, 40, True), (4, 40, False)]


def test_only_secrets_are_left(spark, forest):
    found = find_secrets(documents(spark, TEXTS), forest)
    by_id = {r["doc_id"]: r["n"] for r in found.groupBy("row.doc_id").agg(F.count("*").alias("n")).collect()}
    assert by_id[3] == 1 and by_id[8] == 500 and by_id[9] == 1
    assert not by_id.keys() & {0, 1, 2, 4, 6, 7}


def test_empty_table(spark, forest):
    assert find_secrets(spark.createDataFrame([], SCHEMA), forest).count() == 0


def test_language_of_all_texts(spark):
    """Rare words count too, and parts of made-up secrets do not."""
    names = ["".join(random.Random(k).choices("aeioulmnrst", k=9)) for k in range(1000)]
    docs = spark.createDataFrame([(f"{a} token={SECRET} Bat",) for a in names] + [(None,)], "text string")
    words, transitions = language(docs)
    assert set(words) == set(names)
    assert transitions[1 * 26 + 0] > 0 > transitions[1 * 26 + 25]  # "ba" is likelier than "bz"
    assert re.sub(any_word(["port", "ports", "portal", "able"]), "-", "portsportalxableportab") == "--x--ab"
