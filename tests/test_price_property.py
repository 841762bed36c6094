"""The price rule on generated texts against a plain-Python statement of it."""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from jewelbox.functions.prices import exact_price_from_text, price_from_text


def python_rule(text):
    if text is None or re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return None
    if text == "Free":
        return Decimal(0)
    if re.search(r",[0-9]{1,2}\Z", text):
        digits = re.sub(r"[^0-9,]", "", text).replace(",", ".")
    elif re.search(r"\.[0-9]{1,2}\Z", text):
        digits = re.sub(r"[^0-9.]", "", text)
    else:
        digits = re.sub(r"[^0-9]", "", text)
    if not digits or digits.count(".") > 1 or digits == ".":
        return None
    try:
        return Decimal(digits)
    except InvalidOperation:
        return None


PIECES = st.sampled_from(["1", "23", "456", "7", "0", ".", ",", "'", " ", " ", "€", "$",
                          "CHF ", "kr", "-", "Free", "n/a", "12", "99"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join))


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_price_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", "t", price_from_text("t").alias("p"),
                     exact_price_from_text("t").alias("d")).collect()
    for r in rows:
        want = python_rule(r.t)
        if want is not None and want >= Decimal(10) ** 20:
            continue
        assert (r.d is None) == (want is None), r.t
        if want is not None:
            assert r.d == want and r.p == float(want), r.t
