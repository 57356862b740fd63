"""Secrets against Python's own regular expressions."""

import hashlib
import re

from rostra.llm.credentials import find_secrets, mask_secrets, secrets_report

BASE = [
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]+", 0, 32),
]


def expected(text):
    return sorted((m.start(), k, m.end()) for k, (p, group, least) in enumerate(BASE) for m in re.finditer(p, text or "") if len(m[group]) >= least)


def test_report_equals_python_patterns(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = secrets_report(spark, odd).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for r in rows:
        want = expected(texts[r.doc_id])
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in want)
        assert (r.base_sha256, [r.n_assign, r.n_access, r.n_hex]) == (hashlib.sha256(listed.encode()).hexdigest(), [sum(k == i for _, k, _ in want) for i in range(3)])


def test_parts_are_linked_only_close_by(spark):
    # Credentials made up for the test.
    key = "Zq3" + "xY7k" * 5
    texts = [None, "", "password: token: abcdefghijkl", f"\U0001F600 user: ann then {key}", f"user: ann {'- ' * 300} {key}", f"{key} alone",
             f"see https://a.example.org with token = abcdefgh1 and user=bob", "AKIA" + "Z" * 12 + " " + "0a" * 16, "secret=" + "a" * 9 + " word " * 20000 + "secret=" + "b" * 9]
    docs = spark.createDataFrame([(None if i == 5 else i, t, "x") for i, t in enumerate([*texts, texts[3]])] , "id long, text string, spans string")
    rows = find_secrets(docs, key="id").collect()
    spans = {r.id: [tuple(x) for x in r.spans] for r in rows}
    assert len(rows) == len(texts) + 1 and all([x for x in spans[i] if x[1] < 3] == expected(t) for i, t in enumerate(texts) if i != 5)
    assert [[k for _, k, _ in spans[i]] for i in (3, 4, None, 6)] == [[3, 4], [], [], [5, 0, 3]] and spans[9] == spans[3]
    masked = {r.id: r.text for r in mask_secrets(docs, key="id", mask="*").collect()}
    assert masked[0] is None and masked[3] == "\U0001F600 * then *" and masked[7] == "* *" and masked[2] == texts[2] and masked[8].count("*") == 2
    assert find_secrets(docs.limit(0), key="id").count() == 0


def test_parts_do_not_complete_what_holds_them(spark):
    # Links and credentials made up for the test.
    link, key = "https://en.example.org/wiki/World_War_2_History", "Zq3" + "xY7k" * 5
    texts = [f"see {link} and {link}", f"user: {key}", f"user: ann {link}", f"{link} {key}", f"user: {key} login: bob"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [x.kind for x in r.spans] for r in find_secrets(docs).collect()}
    assert kinds == {0: [], 1: [], 2: [3, 4], 3: [5], 4: [4, 3]}
    assert mask_secrets(docs).where("doc_id = 0").first().text == texts[0]
