"""The divergence audit against a statement of its result over every source and term."""

import random
import re

import duckdb
import pyarrow as pa
import pytest

from specflow.llm import divergence
from specflow.llm.tables import read

SCHEMA = "text string, lang string, source string, term string, value int"


def _same(docs, want_from):
    con = duckdb.connect()
    con.register("documents", want_from)
    want = con.execute(divergence.AUDIT_SQL).fetchall()
    got = divergence.audit_sources(docs).collect()
    assert {tuple(r) for r in got} == set(want)
    assert len(got) == len(want)
    return want


def _docs():
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma-ray", "d3lta", "été", "Été", "漢字", "😀", "I'm", "_", "Z"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr"]), rng.choice(["a", "b", "c", None]), "x", 1) for _ in range(200)]
    # made up odd rows: no text, no language, a language without a common term, repeated rows
    return rows + [(None, "en", "d", "x", 1), ("", None, None, "x", 1), ("one", "de", "a", "x", 1), ("two", "de", "b", "x", 1), ("beta " * 5000, "en", "hot", "x", 1)] + rows[:40] * 2


@pytest.mark.parametrize("terms", [divergence.VOCABULARY, 4])
def test_equals_its_statement(make, terms, monkeypatch):
    monkeypatch.setattr(divergence, "VOCABULARY", terms)
    monkeypatch.setattr(divergence, "PROBE", 1)
    docs = make(_docs(), SCHEMA)
    assert _same(docs, docs.toPandas())


def test_given_documents(spark, tiny_dir):
    docs = read(spark, tiny_dir, "documents")
    assert _same(docs, docs.toPandas())


def test_no_documents(make):
    assert divergence.audit_sources(make([], SCHEMA)).count() == 0


def test_terms_equal_a_plain_search(monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abZ É日\n@[`{~\x00\x7f9", k=rng.randint(0, 40))) for _ in range(300)] + ["", "A", "é", " "]
    monkeypatch.setattr(divergence, "SLICE_BYTES", 64)
    lower = str.maketrans("Z" + "A", "z" + "a")
    want = [[*re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(lower)), ""] for t in texts]
    assert divergence.split_terms(pa.array(texts)).to_pylist() == want
    assert divergence.split_terms(pa.array(texts)[7:30]).to_pylist() == want[7:30]
    assert divergence.split_terms(pa.array([], pa.string())).to_pylist() == []
