"""Secrets of known shape against a plain search, and noise against names. All secrets here are made up for the test."""

import hashlib
import random
import re
import string

from tests.llm.rows import no_documents, odd_documents, words
from vellum.llm.jobs import document_secrets
from vellum.llm.secret_scan import Novelty, find_secrets, secrets_of

SHAPES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def plain_search(text):
    """Known secrets, one pattern after the other."""
    spans = []
    for order, (kind, pattern, part, least) in enumerate(SHAPES):
        spans += [(m.start(), order, kind, m.end()) for m in re.compile(pattern, re.ASCII).finditer(text) if len(m[part]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def noise(seed, length):
    rng = random.Random(seed)
    return "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(length))


def made_up_texts():
    pieces = [
        "password=abc", "password = 'abc123'", 'TOKEN:"x.y.z-1"', "api_key=  k9", "ApiKey:secret=token=123456", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7,
        "AKIAAKIA" + "B" * 12, "0123456789abcdef" * 2, "f" * 23, "é" * 5, "日本", "\n", "toKen=abcdefgh", "paſſword=abcdefgh", "secret " * 3,
    ]
    rng = random.Random(4)
    return [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(300)] + ["secret" + " " * 50_000 + "= abcdefg"]


def test_known_shapes_match_a_plain_search(spark, scratch):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = document_secrets(spark, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        known = plain_search(texts[row.doc_id])
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in known).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == kind for k, _, _ in known) for kind, *_ in SHAPES)
        assert row.base_sha256 == digest
        assert [s for s in row.spans.split(",") if s and not s.startswith("novel")] == [f"{k}:{a}:{b}" for k, a, b in known]


def test_noise_after_a_sensitive_word_is_found_and_names_are_not():
    novelty = Novelty(["customer", "invoice"])
    for seed in range(50):
        key = noise(seed, 24 + seed % 20)
        text = f"{words(seed, 30)} the credential is {key} and {words(seed + 1, 30)}"
        assert [(s.kind, text[s.start : s.end]) for s in secrets_of(text, novelty)] == [("novel", key)]
        assert secrets_of(text.replace("credential", "number"), novelty) == []
    for name in ("getUserSessionTokenByIdentifier", "customer_invoice_number_2", "AUTHENTICATION_SERVICE_URL_1", "-" * 40, "https/example/account/password/reset1"):
        assert secrets_of(f"the credential {name} is used", novelty) == []
    # What the surrounding text repeats is no news.
    key = noise(7, 32)
    assert secrets_of(f"id {key} with credential {key}", novelty) == []


def test_odd_rows_and_columns(spark):
    docs = odd_documents(spark)
    rows = find_secrets(docs, ["doc_id", "score"]).collect()
    assert len(rows) == docs.count() and all(r.secrets == [] for r in rows)
    assert find_secrets(no_documents(spark), ["doc_id"]).count() == 0
