import hashlib
import re
import time

from presswork.llm import private_data, queries
from tests.llm.helpers import documents


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in formats for m in re.finditer(p, text or "") if ok(m[0])]


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (r, listed)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.spans.startswith(listed)


def test_whole_table_matches_plain_patterns(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.private_spans(spark, sf01).collect()
    check(rows, texts)
    secrets = [i for i, t in texts.items() if re.search(r"password=\w{18}|token = \"\w{40}", t)]
    found = {r.doc_id for r in rows if "secret:" in r.spans}
    assert len(found.intersection(secrets)) >= 0.8 * len(secrets)


def test_odd_texts(spark):
    # Invented addresses and numbers.
    texts = dict(enumerate([
        None, "", "a@b.c_x@d.e", "a@b@c.d.", "😀é x.y@mail.example.com😀 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4",
        "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111", "+1 (988) 555-2485) +12 +1+44 20 7946 0000...",
        "1" * 40_000, "1 " * 20_000, "a" * 40_000 + "@", "+1" + "." * 30_000, "@.@.@ a@b.c-d.e- .@-.-", "٣٤٥ 1.2.3.٤"]))
    table = documents(spark, list(texts.items()))
    check(private_data.report(table, private_data.fit(table)).collect(), texts)


def test_redaction(spark):
    rows = [(1, "mail bo@x.example.com or +1 (988) 555-2485 now", "a"), (None, None, "b"), (2, "é none", "c"), (2, "é none", "c")]
    table = documents(spark, rows, "doc_id long, text string, exact_spans string")
    model = private_data.SpanModel([], float("inf"))
    got = private_data.redact_documents(table, model)
    assert got.columns == table.columns
    assert sorted(r.text or "" for r in got.collect()) == ["", "mail <email> or <phone> now", "é none", "é none"]
    assert private_data.report(documents(spark, []), private_data.fit(documents(spark, []))).collect() == []


def test_texts_with_very_many_addresses(spark):
    """A made-up log file with 100,000 addresses; quadratic time would take hours."""
    text = "".join(f"10.{i % 256}.é.x 10.0.{i % 251}.{i % 241} up {'+1 (988) 555-2485 ' * (i % 50 == 0)}\n" for i in range(100_000))
    table = documents(spark, [(1, text), (2, "mail bo@x.example.com")])
    began = time.time()
    model = private_data.fit(table)
    model = private_data.SpanModel(model.trees or [0.0], min(model.threshold, 0.0))
    row = private_data.report(table, model).where("doc_id = 1").first()
    assert (row.n_ip, row.n_phone) == (100_000, 2_000)
    clean = private_data.redact_documents(table, private_data.SpanModel([], float("inf"))).where("doc_id = 1").first().text
    assert clean == re.sub(r"10\.0\.\d+\.\d+", "<ip>", text.replace("+1 (988) 555-2485", "<phone>"))
    assert time.time() - began < 120
