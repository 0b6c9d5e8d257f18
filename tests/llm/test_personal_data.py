"""Places of personal data against Python's regular expressions.  All data are made up."""

import re

from hazeflow.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.rows import SCHEMA, documents, prose


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}
TEXTS = [
    "", None, "write to ann.b@mail.example.org, or a@b_c@d.org_x@y.net", "a@b a@b@c.de @x.y %@-.-..", "é😀 x@y.zz ü 1.2.3.4",
    "10.0.0.1 256.1.1.1 1.2.3 1.2.3.4.5.6.7.8 007.0.00.255 1.1.1.2555", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "card 4111111111111111 4111 1111 1111 1111 and 12 34 5", "1 2  3-4 5--6", "+49 (171) 234-5678. +1 2 +12345678901234567",
    "tel +44 20 7946 0958+44 20 7946 0958", "IBAN DE89 3704 0044 0532 0130 00 or DE88370400440532013000",
    "GB82WEST12345698765432", "a" * 50_000, "9" * 50_000, "a.b@c.de " * 300, prose(1, 3000) + " x@y.org " + prose(2, 100)]


def expected(text):
    spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "", re.ASCII) if valid(m[0])]
    return [s for _, _, s in sorted(spans)]


def test_spans_match_plain_expressions(spark):
    rows = find_personal_data(documents(spark, TEXTS)).select("row.text", "spans").collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        found = [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"]]
        assert [s for s in found if not s.startswith("iban")] == expected(r["text"])
        assert [s for s in found if s.startswith("iban")] == {
            TEXTS[11]: ["iban:5:32"], TEXTS[12]: ["iban:0:22"]}.get(r["text"], [])


def test_a_text_with_very_many_matches(spark):
    """Takes minutes if the time grows with the square of the matches."""
    found = find_personal_data(spark.createDataFrame([("a.b@c.de " * 200_000,)], "text string")).first()["spans"]
    assert [(s["start"], s["end"]) for s in found] == [(9 * i, 9 * i + 8) for i in range(200_000)]


def test_context_raises_the_score(spark):
    rows = find_personal_data(documents(spark, ["card 4111111111111111", "x 4111111111111111"])).where("row.doc_id is not null")
    assert {r["text"]: round(r["s"], 6) for r in rows.selectExpr("row.text", "spans[0].score s").collect()} == {
        "card 4111111111111111": 0.8, "x 4111111111111111": 0.7}


def test_masks_leave_the_rest(spark):
    docs = documents(spark, TEXTS)
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    by_id = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert by_id[1] is None and by_id[0] == "" and by_id[13] == TEXTS[13]
    assert by_id[7] == TEXTS[7]  # the numbers run together, so none of them is confirmed
    assert by_id[10] == "tel [PHONE][PHONE]"
    assert by_id[11] == "IBAN [IBAN] or DE88370400440532013000"
    assert all(not expected(t) for t in by_id.values())


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
