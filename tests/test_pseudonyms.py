"""Released posts: same structure, no names."""

import re
import unicodedata

import pytest

from postpulse.operators.pseudonyms import pseudonymous_posts
from postpulse.plans import jobs

from .conftest import data_path

# Made up for the test.
SECRET = "a secret that only this test uses, and no release"


def pieces(text):
    """The text cut into handles (True) and what is between them (False), character by character."""
    out = [[False, ""]]
    for c in text:
        word = c == "_" or unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
        if out[-1][0] != (word and (out[-1][0] or out[-1][1].endswith("@"))):
            out.append([not out[-1][0], ""])
        out[-1][1] += c
    return out


def test_accounts_keep_one_pseudonym_everywhere(spark):
    texts = ["(@Ana_1)! by ana_1", "@@bob@ANA_1 mail x@y.z @", "@É\u0301cole, @é\u0301COLE @\u0663x @-no @", "", None, "@𝒜b 😀@bob😀", "no handle \\ $1"]
    names = ["ana_1", "Bob", None, "", "É\u0301COLE", "𝒜B", "x y"]
    ids = [0, -1, 2**63 - 1, -(2**63), None, 7, 7]
    rows = spark.createDataFrame([(i, None, n, t, k, None, t) for k, (i, n, t) in enumerate(zip(ids, names, texts))],
                                 "id long, date timestamp, name string, text string, retweets int, country string, hashtags string")
    found = sorted(pseudonymous_posts(rows, SECRET).collect(), key=lambda r: r.retweets)
    pseudonym = {}

    def same(account, hidden):
        assert re.fullmatch("[A-Za-z0-9]+", hidden) and pseudonym.setdefault(account.lower(), hidden) == hidden

    for r, name, text in zip(found, names, texts):
        assert (r.name is None) == (name is None) and r.text == r.hashtags
        if name is not None:
            same(name, r.name)
        if text is None:
            assert r.text is None
            continue
        rest = r.text
        for handle, piece in pieces(text):
            hidden = re.match("u[0-9a-f]{32}", rest)[0] if handle else piece
            assert rest.startswith(hidden)
            rest = rest[len(hidden):]
            if handle:
                same(piece, hidden)
        assert rest == ""
    assert len(set(pseudonym.values())) == len(pseudonym) >= 8
    assert found[4].post is None and found[5].post == found[6].post and len({r.post for r in found}) == 6
    assert not {r.post for r in found} & {i for i in ids if i is not None}
    assert [tuple(r) for r in found] == [tuple(r) for r in sorted(pseudonymous_posts(rows, SECRET).collect(), key=lambda r: r.retweets)]
    assert {r.name for r in pseudonymous_posts(rows, SECRET[::-1]).collect()} & set(pseudonym.values()) == set()
    with pytest.raises(ValueError):
        pseudonymous_posts(rows, "short")


def test_ids_stay_different(spark):
    ids = spark.range(-20_000, 20_000).selectExpr(
        "id", "null AS date", "null AS name", "null AS text", "1 AS retweets", "null AS country", "null AS hashtags")
    ids = ids.selectExpr("id", "CAST(date AS timestamp)", *(f"CAST({c} AS string)" for c in ("name", "text", "country", "hashtags")), "retweets")
    assert pseudonymous_posts(ids, SECRET).select("post").distinct().count() == 40_000


def test_release_has_every_post(spark, scratch):
    root = data_path("sf0.001")
    released = jobs.pseudonymous_posts(spark, root, SECRET, f"{scratch}/release")
    assert released.columns == ["post", "date", "name", "text", "retweets", "country", "hashtags"]
    assert released.count() == jobs.typed_posts(spark, root).count()
