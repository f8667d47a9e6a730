"""Every operator on small tables, against plain Python or a public library. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import (bpe, exact_dedup, language, line_templates, packing, pivots, simhash, substring_dedup, toxicity,
                          vector_search, warc)

SCHEMA = "doc_id long, text string, count int, length string, _block int"


def table(spark, rows):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, 7, "x", None) for i, t in rows], SCHEMA).repartition(3)


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and red blue river stone cloud walks sings".split()) + str(rng.randrange(99))
                    for _ in range(n))


ODD = [(None, None), (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (6, "ä ö 漢字"),
       (7, "word " * 30000), (8, sentence(1, 50)), (9, sentence(1, 50))]

OPERATORS = {
    "packing": packing.pack,
    "copy_groups": exact_dedup.copy_groups,
    "drop_copies": exact_dedup.drop_copies,
    "near_copy_groups": simhash.near_copy_groups,
    "drop_near_copies": simhash.drop_near_copies,
    "repeats": substring_dedup.repeats,
    "drop_repeats": substring_dedup.drop_repeats,
    "line_templates": line_templates.drop_template_lines,
    "toxicity": lambda docs: toxicity.score(docs, {}),
    "drop_toxic": lambda docs: toxicity.drop_toxic(docs, {}),
    "language": lambda docs: language.predict(docs, language.ByteTagger(["a", "b"])),
    "bpe": lambda docs: bpe.encode(docs, vocabulary()),
}


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    found = {r.doc_id for r in OPERATORS[name](table(spark, ODD)).collect()}
    assert {4, 7, 8} <= found
    assert OPERATORS[name](table(spark, []).limit(0)).count() == 0


def test_exact_copies(spark):
    rows = [(3, "a  b"), (1, "a\tb"), (2, "a b "), (4, None), (5, ""), (None, "a b")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(table(spark, rows)).collect()}
    assert found == {(3, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False), (2, 2, 1, True), (4, 4, 2, True),
                     (5, 4, 2, False)}
    kept = exact_dedup.drop_copies(table(spark, [*rows, (1, "a\tb")]))
    assert kept.columns == table(spark, rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_only_rows_with_rivals_are_grouped_by_their_whole_text(spark, monkeypatch):
    refine = exact_dedup._refine
    # With the last level left out, nothing may be grouped.
    monkeypatch.setattr(exact_dedup, "_refine", lambda *a: refine(*a).withColumn(a[-1], F.lit(None).cast("string")))
    found = exact_dedup.copy_groups(table(spark, [(1, "a"), (2, "a")])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 1, 1), (2, 2, 1)}


def test_one_of_several_equal_rows_stays(spark):
    found = exact_dedup.copy_groups(table(spark, [(5, "a b"), (5, "a b"), (7, "a  b"), (8, "c")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (5, 5, 3, False), (5, 5, 3, True), (7, 5, 3, False), (8, 8, 1, True)]


BIG = 2 ** 60 + 1


@pytest.mark.parametrize("name", ["toxicity", "language", "bpe", "near_copy_groups", "drop_near_copies", "copy_groups"])
def test_large_ids_stay_exact_beside_null_ones(spark, name):
    rows = table(spark, [(BIG, sentence(1, 30)), (None, sentence(2, 30)), (7, sentence(3, 30))]).coalesce(1)
    assert {r.doc_id for r in OPERATORS[name](rows).collect()} == {BIG, None, 7}


def test_near_copies_are_selected_by_row(spark):
    near, other = [f"{sentence(1, 400)} end{i}" for i in range(3)], sentence(9, 60)

    def kept(rows):
        return sorted((r.doc_id is None, r.doc_id, r.text == other) for r in simhash.drop_near_copies(table(spark, rows)).collect())

    assert kept([(5, t) for t in near]) == [(False, 5, False)]
    assert kept([(1, near[0]), (2, near[1]), (2, other)]) == [(False, 1, False), (False, 2, True)]
    assert kept([(1, near[0]), (None, near[1]), (None, other)]) == [(False, 1, False), (True, None, True)]
    assert kept([(3, near[0]), (3, near[0])]) == [(False, 3, False)]


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    start = [rng.getrandbits(64) for _ in range(60)]
    prints = {p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(8))) for p in start for _ in range(12)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    found = {r.print: r.component for r in simhash.linked_prints(
        spark.createDataFrame([(p, 1) for p in signed], "print long, n long")).collect()}
    groups = {p: {p} for p in signed}
    for a in signed:
        for b in signed:
            if groups[a] is not groups[b] and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4:
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    assert all(found[p] == min(groups[p]) for p in signed)


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_CHARS", 1000)
    passage, other = sentence(1, 45), sentence(2, 20)
    rows = [(i, f"{sentence(10 + i, i)} {passage} {sentence(30 + i, 5)}") for i in range(12)]
    rows += [(50, other), (40, f"{other} x {other}"), (60, sentence(2, 19)), (61, sentence(2, 19)), (62, None)]
    words = {i: (t or "").split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][at:at + 20]), (i, at))
    for row in substring_dedup.repeats(table(spark, rows)).collect():
        own = words[row.doc_id]
        gone = {k for at in range(len(own) - 19) if first[tuple(own[at:at + 20])] < (row.doc_id, at)
                for k in range(at, at + 20)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    own, library = bpe.PrefixEncoder(vocabulary()), Tokenizer.from_file(vocabulary())
    rng = random.Random(5)
    texts = ["", "ΟΔΟΣ İstanbul", "a\x1cb\x85c　d", "x<|endoftext|>Y<|startoftext|>", "don't WE'LL ½ ²", "a" * 900,
             "😀👩‍👧 日本語", "</w> a</w>b", *("".join(rng.choices("aabcdethinger'. 1é\n", k=70)) for _ in range(400))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_bucket_boundaries_are_the_best_possible():
    from itertools import combinations

    rng = random.Random(2)
    for _ in range(20):
        lengths = sorted(rng.sample(range(1, 60), 9))
        counts = [rng.randrange(1, 50) for _ in lengths]

        def padding(bounds, lengths=lengths, counts=counts):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))

        best = min(padding([*some, lengths[-1]]) for some in combinations(lengths[:-1], 3))
        bounds = packing.best_boundaries(lengths, counts, 4)
        assert len(bounds) <= 4 and padding(bounds) == best


def test_packed_batches_hold_every_word_within_the_budget(spark):
    rows = [(i, sentence(i, i % 40)) for i in range(300)]
    packed = packing.pack(table(spark, rows), max_tokens=16, n_buckets=3, batch_tokens=64).collect()
    for i, text in rows:
        assert " ".join(r.text for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)).strip() == text
    sizes = {}
    for r in packed:
        if r.n_tokens:
            sizes[r.bucket_tokens, r.batch] = sizes.get((r.bucket_tokens, r.batch), 0) + r.bucket_tokens
    assert max(sizes.values()) <= 64


def test_archives_return_every_page(spark, scratch_dir):
    big, small = "é" * 700, "tiny"
    rows = [(1, "http://a/ b", big), (2, None, big), (9, "u", big), (3, "u", small), (4, "u", small), (5, "u", None),
            (None, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in warc.round_trip(pages, scratch_dir + "/w").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        body, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        revisit = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == body


def test_pages_without_an_id_revisit_equal_ones(spark):
    page = "<p>made up</p>" * 200
    rows = spark.createDataFrame([(9, "http://a", page), (None, "http://b", page), (3, "http://c", "x"), (None, None, "x")],
                                 "page_id long, url string, html string")
    assert {(r.id, r.url, r.refers_to) for r in warc.with_roles(rows).collect()} == {
        (9, "http://a", None), (None, "http://b", 9), (3, "http://c", None), (None, None, None)}


def test_pivot_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    found = pivots.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(vectors * 256)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_pivot_search_keeps_rows_that_share_an_id(spark):
    schema = "vec_id long, embedding array<double>, row int"
    rows = [(0, [1.0, 1.0], 0), (7, [1.0, 0.0], 0), (7, [2.0, 2.0], 0), (8, [1.5, 1.0], 0), (None, [9.0, 9.0], 0)]
    found = pivots.top_scores(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 262144), (0, 2, 8, 163840), (0, 3, 7, 65536)]
    assert pivots.top_scores(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_pivot_search_refuses_vectors_of_different_lengths(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="between 1 and 2 components"):
        pivots.top_scores(rows, F.col("vec_id") == 1)


def test_pivot_bounds_rule_out_far_vectors_without_scoring_them():
    rng = np.random.default_rng(1)
    v = np.floor(np.concatenate([rng.normal(0, 3, (900, 4)), rng.normal(0, 3, (100, 4)) + 5000]))
    n = np.arange(1000)
    found = pivots.PivotTable(vector_search.Vectors(n, n, n * 0, v))
    scores, bounds = v @ v[950], found.bounds(v[950] @ v[950], vector_search.distances(v[950:951], found.pivots)[0])
    assert (bounds >= scores).all() and (bounds[:900] < np.sort(scores)[-6]).all()


def test_recurring_lines_go_even_where_fields_vary(spark):
    rows = [(i, f"{sentence(i, 9)}\nPage served by host{i} in region {'abcdefgh'[i % 8] * 3} today\nunique words {sentence(-i, 6)}")
            for i in range(1, 31)]
    for row in line_templates.drop_template_lines(table(spark, rows)).collect():
        text = dict(rows)[row.doc_id].split("\n")
        assert (row.n_lines, row.n_dropped, row.kept_text) == (3, 1, f"{text[0]}\n{text[2]}")


def test_unrelated_documents_do_not_change_which_lines_recur(spark):
    rows = [(i, f"{sentence(i, 9)}\nReleased under the terms of the old river licence") for i in range(3)]
    others = spark.range(1000, 111_000).selectExpr("id AS doc_id", "'' AS text")
    docs = table(spark, rows).select("doc_id", "text")
    few, many = ({r.doc_id: r.n_dropped for r in line_templates.drop_template_lines(d).filter("doc_id < 1000").collect()}
                 for d in (docs, docs.union(others)))
    assert few == many == {0: 0, 1: 1, 2: 1}


def test_lines_that_only_begin_alike_stay(spark):
    names = "ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()
    rows = [(i, f"There is a {name} {name[::-1]}\n{sentence(i, 9)}") for i, name in enumerate(names)]
    for row in line_templates.drop_template_lines(table(spark, rows)).collect():
        assert (row.n_dropped, row.kept_text) == (0, dict(rows)[row.doc_id])


def test_short_and_exactly_repeated_lines_go(spark):
    rare = "Released under the terms of the old river licence"
    rows = [(i, f"Home\n{sentence(i, 9)}\nPage {i}\n{i} 7\n你好世界\n12\n\n{rare if i < 3 else sentence(-i, 7)}") for i in range(12)]
    copies = [(i, f"{sentence(50, 9)}\n{sentence(51, 9)}") for i in range(50, 65)]
    found = {r.doc_id: r for r in line_templates.drop_template_lines(table(spark, rows + copies)).collect()}
    for i, text in rows:
        lines = text.split("\n")
        # The first document keeps what recurs word for word.
        want = [lines[1], lines[3], "12", ""] + lines[7:] * (i >= 3) if i else lines[:2] + lines[3:]
        assert found[i].kept_text.split("\n") == want
    assert all(found[i].kept_text == text for i, text in copies)


def test_one_near_copy_keeps_the_shared_lines(spark):
    shared = [sentence(i, 9) for i in range(6)]
    rows = [(i, "\n".join([*shared, sentence(20 + i, 9)])) for i in (4, 5, 6)]
    found = {r.doc_id: r.kept_text for r in line_templates.drop_template_lines(table(spark, rows)).collect()}
    assert found == {4: rows[0][1], 5: sentence(25, 9), 6: sentence(26, 9)}


def plain_template_lines(rows, min_docs=10, min_fixed=0.6, min_share=0.3, min_repeats=3):
    """The rules for recurring lines in plain Python: the lines that each document keeps."""
    digits, letters = re.compile("[0-9]"), re.compile(r"[^\W\d_]")
    holders, leaves = {}, {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            tokens = tuple(line.split())
            if len(tokens) > 3 or letters.search(line):
                holders.setdefault(tokens, {}).setdefault(text, []).append(i)
    for tokens in holders:
        if len(tokens) > 3 or 2 * sum(not digits.search(t) for t in tokens) >= len(tokens):
            leaves.setdefault((len(tokens), *("#" if digits.search(t) else t for t in tokens[:3])), []).append(tokens)
    gone = {}
    for lines in leaves.values():
        # Every different line counts for one document: the test gives each document one line of a leaf.
        if len({min(holders[line]) for line in lines}) < min_docs:
            continue
        fixed = {(k, t) for line in lines for k, t in enumerate(line) if k > 2 and not digits.search(t)
                 and sum(other[k] == t for other in lines) >= min_share * len(lines)}
        for line in lines:
            if len(line) <= 3 or sum((k, t) in fixed for k, t in enumerate(line)) >= min_fixed * (len(line) - 3):
                gone[line] = None
    for line, texts in holders.items():
        if letters.search(" ".join(line)) and len(texts) >= min_repeats:
            gone[line] = min(i for ids in texts.values() for i in ids)
    return {i: [line for line in text.split("\n") if tuple(line.split()) not in gone or gone[tuple(line.split())] == i] for i, text in rows}


@pytest.mark.parametrize("end, few", [("\n", 1000), ("\r\n", 1000), (" \t\r\n", 0)])
def test_kept_lines_equal_plain_rules_whatever_the_line_ends(spark, monkeypatch, end, few):
    monkeypatch.setattr(line_templates, "FEW_LEAVES", few)
    rng = random.Random(8)
    words = "ash birch cedar elm fir hazel".split()

    def line(doc, kind):
        free = " ".join(rng.choices(words, k=rng.randrange(1, 7)))
        return (f"Order {doc} was sent by {rng.choice(words)} on day {doc % 7} again", f"Page {doc}", free, f"{doc} {doc} {doc} 5 {doc}",
                f"See also the {free}", "---", "")[kind]

    rows = [(i, "\n".join(line(i, kind) for kind in rng.sample(range(7), 5))) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(5)]
    want = plain_template_lines(rows)
    assert 50 < sum(len(t.split("\n")) - len(want[i]) for i, t in rows) < 250
    found = line_templates.drop_template_lines(table(spark, [(i, t.replace("\n", end)) for i, t in rows]))
    for row in found.collect():
        assert [x.rstrip() for x in row.kept_text.split("\n")] == want[row.doc_id] or not want[row.doc_id] and not row.kept_text


def test_toxicity_weighs_clauses(spark):
    grammar = toxicity.Grammar({})
    scores = [grammar.score(t) for t in (
        "You are a stupid idiot.", "A stupid idiot.", "He said a stupid idiot.", "Not a stupid idiot.", "A calm day.")]
    assert scores == sorted(scores, reverse=True) and scores[0] >= toxicity.THRESHOLD > scores[3] and scores[4] == 0
    rows = [(f"{sentence(i, 20)} " + ("blorg" + "aeiou"[i % 5] * 2 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    assert "blorg" in toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))


def test_adjacent_clauses_are_weighed_once():
    grammar = toxicity.Grammar({})
    # Two reported insults of half weight each.
    assert grammar.score("The critic said it was trash. He said it was stupid.") == pytest.approx(1 - np.exp(-1.0))
    weighed = []
    grammar.clause_harms = lambda clause: weighed.append(clause) or []
    grammar.score("a fine day. it was trash.he is stupid! an idiot")
    assert weighed == [" it was trash.", "he is stupid!", " an idiot"]


def test_long_clean_texts_are_kept():
    grammar = toxicity.Grammar({})
    assert grammar.score("Beat the eggs. Burn no butter. Shoot the scene again. " * 50) == 0
    assert grammar.score("Le beat du morceau. " * 50) == 0
    assert grammar.score("When you beat the eggs, don't burn your fingers.") < toxicity.THRESHOLD
    # An insult in every chapter of a novel weighs as much as one.
    chapter = f"What a stupid mistake. {sentence(1, 200)}. "
    assert grammar.score(chapter * 30) == grammar.score(chapter) < toxicity.THRESHOLD
    # Made-up threats.
    assert grammar.score("I will hurt you. I will kill you.") >= toxicity.THRESHOLD
    assert grammar.score(f"{sentence(1, 2000)}. You are a stupid idiot.") >= toxicity.THRESHOLD


def test_insults_of_a_rare_language_are_learned_and_copied_wording_is_not(spark):
    # The insults "gorblax" and "zamuvotirelo" are made up for the test.
    rows = [(f"{sentence(i, 9)} gorblax {sentence(-i, 9)}", 1) for i in range(1, 91)]
    rows += [(f"{sentence(i, 9)} zamuvotirelo{'aeiou'[i % 5]} {sentence(-i, 9)}", 1) for i in range(200, 208)]
    rows += [(f"{sentence(i, 20)}", 0) for i in range(300, 2300)]
    rows += [(f"a plimsa dratuk wellon {i}", 1) for i in range(40)] + [("one quennit text", 1)] * 40
    learned = toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(learned) == {"gorblax ", "zamuvotirelo"}


def test_no_neutral_word_is_learned_when_half_of_the_texts_are_toxic(spark):
    # The insult "gorblax" is made up for the test; all other words are as common in both halves.
    words = [f"{a}{b}{c}" for a in ("bel", "dor", "fim", "gan") for b in ("ka", "lo", "mi", "ru") for c in "abcdefghijklmnop"]
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(words, k=9) + ["gorblax"] * (i % 2) + rng.choices(words, k=3)), i % 2) for i in range(400)]
    assert set(toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))) == {"gorblax "}


def test_texts_without_letters_have_no_language():
    tagger = language.ByteTagger(["a", "b"])
    assert [label for label, _ in tagger.label(["5½", "² ³", "", None, "漢"])][:4] == ["und"] * 4
    assert tagger.label(["漢"])[0][0] in ("a", "b")


def test_language_network_learns_held_out_texts(spark):
    syllables = {"aa": "ka lo mi tu re", "bb": "schr ung pfl eit kn"}

    def text(label, seed):
        return " ".join("".join(random.Random(f"{seed}{k}").choices(syllables[label].split(), k=3)) for k in range(20))

    rows = [(i, text(label, i), label) for i in range(120) for label in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tagger = language.train(docs.filter("doc_id < 80"))
    found = tagger.label([t for i, t, _ in rows if i >= 80] + [None, "123 !"])
    right = [f[0] == label for f, label in zip(found, [label for i, _, label in rows if i >= 80], strict=False)]
    assert np.mean(right) > 0.95 and found[-2:] == [("und", 0.0), ("und", 0.0)]


def test_gradients_match_differences():
    tagger, rng = language.ByteTagger(["a", "b", "c"]), np.random.default_rng(4)
    data, wanted = rng.integers(0, 256, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    grads = tagger.gradients(data, wanted)

    def loss():
        return -np.log(tagger.probabilities(data)[:, wanted, np.arange(4)].astype(np.float64)).mean()

    for name, at in ((("states", "f"), (3, 2)), (("states", "b"), (14, 1)), (("output", "b"), (1, 4)),
                     (("inputs", "f"), (2, int(data[1, 0])))):
        weight = tagger.weights[name]
        before, step = weight[at], 1e-2
        weight[at] = before + step
        up = loss()
        weight[at] = before - step
        down = loss()
        weight[at] = before
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), abs=2e-4)


def test_texts_are_split_at_ascii_white_space_only():
    assert re.findall(r"[^\x20\x09-\x0D]+", "a b c\x0bd") == ["a b", "c", "d"]
    assert simhash.fingerprint("A b C d") == simhash.fingerprint("a  B\nc\td") != simhash.fingerprint("a b c d")
