"""Suggestions for requested codes without an address, against a plain comparison of all codes."""

from datetime import datetime

from postal_spark.operators.suggest import suggest_ceps

DIGITS = "0123456789"


def _one_slip(code: str) -> set[str]:
    """All texts that one slip makes of a code."""
    cuts = [(code[:i], code[i:]) for i in range(len(code) + 1)]
    wrong = {a + d + b[1:] for a, b in cuts if b for d in DIGITS}
    swapped = {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return wrong | swapped | {a + b[1:] for a, b in cuts if b} | {a + d + b for a, b in cuts for d in DIGITS}


def _expected(typed: str, codes: set[str], asked: dict[str, int]):
    if any(c.isalpha() for c in typed):
        return None, []
    digits = "".join(str(int(c)) for c in typed if c.isdecimal())
    for whole in (digits, "0" + digits):
        if len(whole) == 8 and whole in codes:
            return "spelling", [whole]
    near = sorted((c for c in codes if digits in _one_slip(c)), key=lambda c: (-asked.get(c, 0), c))
    return ("slip" if near else None), near


def test_suggestions_equal_a_comparison_of_all_codes(spark):
    codes = {"01000000", "01000001", "01000010", "10000000", "12345678", "12345687", "22345678", "99999999"}
    # Made-up typed codes: spellings, slips, words and codes that nothing resembles.
    typed = [
        "1000000", "01.000.000", "０１０００００１", "𝟏2345678", "0100000", "010000000", "12345768", "1234567", "123456789",
        "92345678", "02345678", "2345678", "99999999 9", "rua 01000000", "5", "...", "01000011", "55555555", "0100000012", "11000000",
    ]
    asked = {"12345687": 2, "01000001": 1}
    texts = typed + ["01000-001", "12345687", " 12345687"] + [None, ""]
    now = datetime(2026, 3, 2)
    rows = [(i, now, now, "app", t) for i, t in enumerate(texts)] + [(0, now, now, "app", typed[0])]
    lookups = spark.createDataFrame(rows, "lookup_id long, requested_at timestamp, received_at timestamp, channel string, cep_text string")
    unified = spark.createDataFrame([(c,) for c in sorted(codes)] * 2 + [(None,), ("0100000x",)], "cep string")
    got = {r["cep"]: (r["kind"], r["suggestions"]) for r in suggest_ceps(lookups, unified).collect()}
    assert got == {t: _expected(t, codes, asked) for t in typed}
    assert {kind for kind, _ in got.values()} == {"spelling", "slip", None}
    assert {r["lookups"] for r in suggest_ceps(lookups, unified).collect()} == {1}
    assert suggest_ceps(lookups, unified.limit(0)).filter("size(suggestions) > 0").isEmpty()
