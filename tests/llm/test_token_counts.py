import random

from linkrank.llm import packing
from linkrank.llm.token_counts import TokenTree, apply_edits, count_tokens, counter, cut


def test_tree_follows_random_edits():
    count = counter(packing.default_ranks())
    pick = random.Random(1)
    bits = ["word", " ", "  ", "\n", " is", "'s", "12", "!?", " é", " ", "x" * 40]
    for _ in range(60):
        text = "".join(pick.choices(bits, k=pick.choice([0, 3, 900, 3000])))
        pieces = cut(text)
        assert "".join(pieces) == text
        tree = TokenTree.of(pieces, [count(p) for p in pieces])
        assert tree.tokens[1] == count(text)
        pieces = tree.pieces(text)
        for _ in range(8):
            start = pick.randint(0, len(text)) if pick.random() < 0.5 else len("".join(pieces[: pick.randint(0, len(pieces))]))
            end = min(len(text), start + pick.choice([0, 1, 5, 1500]))
            new = "".join(pick.choices(bits, k=pick.randint(0, 4)))
            tree.edit(pieces, start, end, new, count)
            text = text[:start] + new + text[end:]
            assert "".join(pieces) == text
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_counts_of_tables(spark):
    ranks = packing.default_ranks()
    count = counter(ranks)
    text = "one two three. " * 400
    rows = [(1, text, [(5, 8, "2"), (4000, 4001, " and ")]), (2, None, None), (3, "", [(0, 9, "new")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    got = {r.doc_id: r for r in apply_edits(count_tokens(docs, ranks), ranks).collect()}
    want = text[:5] + "2" + text[8:4000] + " and " + text[4001:]
    assert (got[1].text, got[1].n_tokens) == (want, count(want))
    assert 0 < got[1].n_encoded < len(want)
    assert (got[2].text, got[2].n_tokens, got[2].n_encoded) == ("", 0, 0)
    assert (got[3].text, got[3].n_tokens) == ("new", count("new"))
    assert count_tokens(docs.limit(0), ranks).count() == 0


def test_long_insertions_and_incomplete_edits(spark):
    ranks = packing.default_ranks()
    count = counter(ranks)
    edits = "array<struct<start: int, end: int, text: string>>"
    text = "some words here " * 200
    inserted = " and more of them" * 20_000
    docs = spark.createDataFrame(
        [(1, text, [(100, 100, inserted), (None, 3, "x"), (2, None, "y"), None, (0, 4, None)])], f"doc_id int, text string, edits {edits}"
    )
    once = apply_edits(count_tokens(docs, ranks), ranks)
    row = once.first()
    want = text[4:100] + inserted + text[100:]
    assert row.text == want and row.n_tokens == count(want)
    again = apply_edits(once.drop("edits", "n_encoded").selectExpr("*", f"cast(array(struct(170000, 170001, 'Q')) as {edits}) as edits"), ranks).first()
    assert again.text == want[:170000] + "Q" + want[170001:] and again.n_tokens == count(again.text)
    assert again.n_encoded < 3000
