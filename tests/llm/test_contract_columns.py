"""Columns that the corpus queries derive from their operators, against plain Python on made-up texts."""

import hashlib
import random
import re

from wxhouse.llm.queries import personal_data_spans

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected_spans(text):
    found = [(m.start(), KINDS.index(kind), m.end()) for kind in KINDS for m in re.finditer(PATTERNS[kind], text or "") if confirmed(kind, m[0])]
    return [f"{KINDS[rank]}:{start}:{end}" for start, rank, end in sorted(found)]


def test_personal_data_spans_equal_plain_python(spark, tmp_path):
    draw = random.Random(11)
    # Made-up personal data; several kinds begin at the same character.
    parts = ["1.2.3.4@x.com", "4111111111111111@a.b", "+4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "me@site.org", "+1 (212) 555-0100", "é\U0001F600", " ", ", ", "a", "5", "."]
    texts = [None, "", "1.2.3.4@x.com", *("".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(400))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in personal_data_spans(spark, str(tmp_path)).collect():
        expected = expected_spans(texts[r["doc_id"]])
        assert [s for s in r["spans"].split(",") if s.split(":")[0] in KINDS] == expected, texts[r["doc_id"]]
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(kind + ":") for s in expected) for kind in KINDS]
