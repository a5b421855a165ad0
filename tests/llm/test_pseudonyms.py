"""Which values count as personal data, and what their pseudonyms look like. None of these values belongs to anyone."""

from __future__ import annotations

import datetime as dt
import re

from voltline.llm import jobs
from voltline.llm.pseudonyms import pseudonymise

REPLACED = [
    "743-555-3824", "(743) 555-3824", "743.555.3824", "+44 20 7946 0958", "+36 1 555 0199", "31.12.1999", "12/31/1999", "31/12/1999", "1999-12-31",
    "10.2.3.4", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "a.b@mail.example.co.uk",
]
KEPT = [
    "+10000 users", "+999 12345678", "release 10.2.3.4", "version: 10.2.3.4", "v10.2.3.4", "commit b44e15e09fd311c3cf3163b66d5a9875b883d8ce", "143-555-3824", "30.02.1999",
    "13/31/1999", "1.743-555-3824", "a@b", "3.14159",
]


def changed(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r["text"] for r in pseudonymise(rows, "key").orderBy("n").collect()]


def test_values_change_within_their_format(spark):
    texts = [f"É ({value}), {value}." if value[0] != "(" else f"É {value}, {value}." for value in REPLACED]
    for value, before, after in zip(REPLACED, texts, changed(spark, texts)):
        parts = re.findall(re.sub(r"[0-9a-z]+", lambda m: f"[0-9a-z]{{1,{max(3, len(m[0]))}}}", re.escape(value).replace("\\", "\\")), after)
        assert after != before and value not in after
        assert len(parts) == 2 and parts[0] == parts[1], (value, after)
    dates = changed(spark, ["31.12.1999", "12/31/1999", "1999-12-31"])
    assert [dt.datetime.strptime(d, form) for d, form in zip(dates, ("%d.%m.%Y", "%m/%d/%Y", "%Y-%m-%d"))] == [dt.datetime.fromisoformat(dates[2])] * 3


def test_other_numbers_and_ids_stay(spark):
    assert changed(spark, KEPT) == KEPT


def test_very_long_texts(spark):
    """Runs that look like the start of a value must neither exhaust the stack nor take long."""
    texts = ["x@" + "a." * 500_000 + "com", "7" * 1_000_000, "+1" + " 2" * 500_000, "a" * 1_000_000 + "@", "1." * 500_000, "@a-" * 300_000]
    assert [len(t) for t in changed(spark, texts)] == [len(t) for t in texts]


def test_no_texts(spark):
    assert changed(spark, []) == []


def test_without_a_configured_key_a_secret_one_is_drawn(monkeypatch):
    monkeypatch.delenv(jobs.KEY_VARIABLE, raising=False)
    assert len(jobs.pseudonym_key()) == 64 and jobs.pseudonym_key() == jobs.pseudonym_key()
    monkeypatch.setenv(jobs.KEY_VARIABLE, "mine")
    assert jobs.pseudonym_key() == "mine"
