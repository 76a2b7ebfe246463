"""Corpus operators against brute force, exact round trips and worked examples."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from snaptrack.llm import (byte_bpe, jaccard_join, main_text, packing, pseudonyms, repeated_text,
                           text_search, toxicity, url_trust, vector_tree)
from snaptrack.llm.storage import stored
from snaptrack.session import checkpoint_root

WORDS = [a + b for a in "ba de ki lo mu na po re si tu".split() for b in "n r s t x".split()]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: copies, near copies, a shared passage, repeats, short and empty ones."""
    base, passage = prose(1, 300), prose(2, 60)
    edited = base.split()
    edited[10] = edited[200] = "new"
    far = [w if i % 4 else "x" + w for i, w in enumerate(base.split())]
    chain = [" ".join(base.split()[k:] + prose(9, k).split()) for k in range(0, 60, 6)]
    return [base, base.upper(), " ".join(edited), " ".join(far), prose(3, 80) + " " + passage,
            passage + " " + prose(4, 90), "ab " * 400, "one two", "One  two", "", None, "é" * 300,
            *chain]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string")


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(spark, texts, words, percent):
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))}
                    if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in group:
            for b, other in enumerate(sets):
                both = len(sets[a] & other)
                if both and 100 * both >= percent * len(sets[a] | other):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.jaccard_components(frame(spark, texts), words, percent).collect()
    component = {r.doc_id: r.component_id for r in found}
    whole = {i: min(j for j in component if component[j] == component[i]) for i in component}
    assert component == whole and len(found) == len(texts)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    for a, own in enumerate(sets):
        for b, other in enumerate(sets):
            linked = own and 100 * len(own & other) >= percent * len(own | other)
            assert not linked or component[a] == component[b]
    assert component[3] == 3 and component[7] == component[8] == 7 and component[9] == 9


def test_similar_documents_leave_only_their_result_on_disk(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in range(0, 400, 40)]
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    found = jaccard_join.jaccard_components(frame(spark, texts), 4, 85)
    left = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert [name.rsplit("-", 1)[0] for name in left] == ["similar-documents"]
    assert {r.component_id for r in found.collect()} == {0}


def test_similar_documents_are_the_same_if_pairs_are_compared_in_parts(spark, texts, monkeypatch):
    whole = jaccard_join.jaccard_components(frame(spark, texts), 4, 85).collect()
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 2)
    assert sorted(jaccard_join.jaccard_components(frame(spark, texts), 4, 85).collect()) == sorted(whole)


def test_regions_with_the_same_members_become_one(spark):
    rows = [(doc, region) for region in range(50) for doc in (1, 2)] + [(1, 99), (3, 99)]
    regions = spark.createDataFrame(rows, "doc_id long, region long").select(
        "region", jaccard_join.distinct_region(F.col("doc_id"), Window.partitionBy("region"))
        .alias("same"))
    same = {r.region: r.same for r in regions.collect()}
    assert len({same[region] for region in range(50)}) == 1 and same[99] != same[0]


def test_every_region_is_in_one_slice():
    sets = [np.array(keys, np.uint64) for keys in ([5, 2**63 + 1, 6, 7], [], [6, 5, 12])]
    columns = [column.to_pylist() for column in jaccard_join.sliced(sets)]
    assert len(columns) == jaccard_join.REGION_SLICES
    for own, parts in zip(sets, zip(*columns)):
        assert sorted(key % 2**64 for part in parts for key in part) == sorted(own.tolist())
    places = [{key for own in column for key in own} for column in columns]
    assert sum(map(len, places)) == len(set().union(*places))


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([len(batch)], pa.int64())})

    rows = spark.range(0, 5000, 1, 1).mapInArrow(sizes, "rows long")
    assert {row["rows"] for row in stored(rows, "sizes", texts=True).collect()} == {1000}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (1, 40, 700, 9000):
        own = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        other = np.union1d(own[size // 10:], rng.integers(0, 1 << 63, size // 8).astype(np.uint64))
        changed = np.bitwise_count(jaccard_join.sketch(own) ^ jaccard_join.sketch(other)).sum()
        assert changed <= len(np.setxor1d(own, other))
    assert not jaccard_join.sketch(own[:0]).any()


def test_repeated_text_matches_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    docs = frame(spark, texts)
    left = repeated_text.without_spans(F.col("text"), F.col("spans"))
    as_text = repeated_text.text_without_spans(F.col("text"), F.col("spans"))
    rows = (docs.join(repeated_text.repeated_spans(docs), "doc_id", "left")
            .select("doc_id", left.alias("left"), as_text.alias("as_text"))
            .select("doc_id", "left.*", "as_text").collect())
    assert len(rows) == len(texts)
    for row in rows:
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 199):
            if seen[own[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert row.kept == bytes(b for b, out in zip(own, gone) if not out)
        assert row.as_text == row.kept.decode(errors="ignore")
        assert (row.n_bytes, row.n_removed) == (len(own), gone.sum())
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_differing_runs_are_refined_in_parts_of_whole_buckets(monkeypatch):
    rows = pd.DataFrame({"bucket": np.repeat([5, 7, 8, 9], [3, 1, 4, 2]), "text": [b"x" * 40] * 10})
    monkeypatch.setattr(repeated_text, "COMPARED_BYTES", 100)
    parts = [part["bucket"].tolist() for part in repeated_text._whole_buckets(rows)]
    assert parts == [[5, 5, 5], [7, 8, 8, 8, 8], [9, 9]]


def test_tokens_match_the_library_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    lines = byte_bpe.read_ranks(path)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks=ranks,
                                special_tokens={})
    texts = ["Don't  stop\n\n  now ", "a   b \n c", "日本語 😀 naïve", "aaaa" * 300, " " * 9, "", None,
             " lead", "x\t \ty", "12345 6,7", *(prose(s, 50) for s in range(5))]
    ids = byte_bpe.encode_text(F.col("text"), lines)
    rows = (frame(spark, texts)
            .select("doc_id", ids.alias("ids"), byte_bpe.encode_and_decode(F.col("text"), lines).alias("both"))
            .select("doc_id", "ids", "both", byte_bpe.decode_tokens(F.col("ids"), lines).alias("back"))
            .collect())
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.both.token_ids == row.ids and row.both.decoded == row.back
        assert row.ids == library.encode_ordinary(text) and row.back == text.encode()


def test_packing_cuts_and_fills(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        description = file.read()
    library = packing.Tokenizer.from_str(description)
    library.encode_special_tokens = True
    texts = [*texts, "Ünï ΟΔΟΣ <|endoftext|> a\tb", prose(7, 500)]
    rows = packing.pack_documents(frame(spark, texts), description, capacity=128).collect()
    by_doc, by_sequence = Counter(), {}
    for row in rows:
        by_doc[row.doc_id] += row.length
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        assert by_doc[i] == len(library.encode(text or "", add_special_tokens=False).ids) + 1
    for own in by_sequence.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 128
    assert len(by_sequence) <= sum(by_doc.values()) / 128 * 1.1 + 1


def test_two_smaller_pieces_replace_the_smallest():
    # Greedy takes 6 and 3 and leaves 1 free; 2 and 2 in place of the 3 fill the sequence.
    assert sorted(map(sorted, packing.fill_sequences(np.array([6, 3, 2, 2]), 10))) == [[0, 2, 3], [1]]


def test_search_matches_brute_force(spark, texts):
    counts = {i: Counter((t or "").encode().lower().split()) for i, t in enumerate(texts)}
    held = Counter(w for c in counts.values() for w in c)
    docs = sum(bool(c) for c in counts.values())
    mean = sum(sum(c.values()) for c in counts.values()) / docs
    rows = text_search.similar_documents(frame(spark, texts), F.col("doc_id") % 2 == 0, 3).collect()
    for query in range(0, len(texts), 2):
        score = {i: sum(np.log(1 + (docs - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2
                        / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                        for w in counts[query] if w in c)
                 for i, c in counts.items() if i != query}
        best = sorted((round(-s, 9), i) for i, s in score.items() if s > 0)[:3]
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [(round(-r.score, 9), r.doc_id) for r in found] == best


def test_vectors_are_found_with_ties_and_odd_rows(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(600, 16)).round(3)
    points[1::7] = points[1]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] + [1.0] * 15)]
    found = vector_tree.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        F.col("vec_id") % 10 == 0, 5).collect()
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 10):
        score = (units @ units[query]).round(12)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert len(own) == 5 and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 5 * 60 and not {600, 601, 602} & {r.vec_id for r in found}


def test_every_query_finds_enough_vectors(spark):
    random = np.random.default_rng(6)
    points = np.concatenate([np.tile(random.normal(size=8), (1500, 1)), random.normal(size=(40, 8))])
    found = vector_tree.nearest_vectors(spark.createDataFrame(
        [(i, p.tolist(), "x") for i, p in enumerate(points)],
        "vec_id long, embedding array<double>, leaf string"), F.col("vec_id") >= 1490, 5).collect()
    assert Counter(r.query_id for r in found) == {i: 5 for i in range(1490, 1540)}
    assert [r.vec_id for r in sorted(found, key=lambda r: (r.query_id, r["rank"]))][:5] == [*range(5)]


def test_urls_follow_the_longest_rule_and_the_links(spark):
    rules = {"com/": "allow", "bad.com/en/": "block", "org/x/": "block"}
    link = '<a class="k" href="http://{}/p">x</a>'.format
    pages = [(1, "HTTP://Good.COM/a?b=/en/", link("friend.net")), (2, "http://bad.com/en/1", None),
             (3, "http://friend.net/", ""), (4, "http://farm.net/", link("spam.org")),
             (5, "http://spam.org/x/1", ""), (6, None, None), (7, "no-host", ""),
             (8, "http://a.com#/", "")]
    found = {r.page_id: r for r in url_trust.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {
        1: "allow", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow", 7: "allow",
        8: "allow"}
    assert (found[1].host, found[1].path, found[1].rule) == ("good.com", "/a", "com/")
    assert (found[6].host, found[6].path, found[8].rule) == ("", "", None)


def test_trust_reaches_far_hosts_and_settles(spark):
    chain = [(f"h{k}", f"h{k + 1}") for k in range(15)]
    edges = spark.createDataFrame([*chain, ("a", "b"), ("b", "a")], "source string, target string")
    seeds = spark.createDataFrame([("h15", False), ("a", True)], "host string, trusted boolean")
    found = {r.host: r for r in url_trust.host_scores(edges, seeds).collect()}
    assert found["h0"].distrust == pytest.approx(0.15 * 0.85 ** 15)
    assert found["a"].trust == pytest.approx(0.15 / (1 - 0.85 ** 2), rel=1e-5)


def test_pseudonyms_stay_valid_and_linked():
    hide = pseudonyms.Pseudonyms(b"made up for the test").replace
    # Made-up values: a valid and an invalid card number, a date and other numbers.
    card = hide("4111 1111 1111 1111")
    assert card != "4111 1111 1111 1111" and not pseudonyms._luhn(card.replace(" ", ""))
    assert hide("4111-1111-1111-1111").replace("-", "") == card.replace(" ", "")
    for same in ("4111111111111112", "2023-02-30", "999.1.1.1", "page 12 of 345", "v1.2.3", ""):
        assert hide(same) == same
    for changed in ("1999-12-31", "GB82 WEST 1234 5698 7654 32", "+1 (293) 555-0100",
                    "10.20.30.40", "123-45-6789", "some.one@example.com"):
        new = hide(f"see {changed}, or {changed}.")
        assert changed not in new and len(set(new[4:-1].split(", or "))) == 1
    days = {pseudonyms.Pseudonyms(b"k").moved(day, 1000, "day") for day in range(1000)}
    assert days == set(range(1000))


@pytest.mark.parametrize("part", ["a", "a.", "1", "1-", "AB12", "a@", "b@x.", "ab/+"])
def test_long_texts_without_blanks_take_linear_time(part):
    hide = pseudonyms.Pseudonyms(b"made up for the test").replace
    text = part * (1_000_000 // len(part))
    start = time.process_time()
    assert hide(text) == text
    # Made-up address behind the long word.
    assert hide(text + " some.one@example.com").startswith(text + " ")
    assert time.process_time() - start < 5


def test_long_secrets_are_hidden_whole():
    hide = pseudonyms.Pseudonyms(b"made up for the test").replace
    text = f'"{"0" * 999}1"'  # made up for the test
    assert max(map(len, re.findall("0+", hide(text)))) < 12


def test_pseudonyms_need_a_key():
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(F.lit("x"), b"")


@pytest.mark.parametrize("part", ["<script ", "<a ", "<!", "<a '", '<a "', "</ul>", "<svg>", "<"])
def test_long_pages_with_open_tags_take_linear_time(part):
    start = time.process_time()
    page = "<article><p>The text.</p></article>" + part * (1_000_000 // len(part))
    assert main_text.main_text(page).startswith("The text.")
    assert time.process_time() - start < 5


def test_values_are_found_among_other_groups():
    hide = pseudonyms.Pseudonyms(b"made up for the test").replace
    # Made-up values: published sample numbers, followed or preceded by what often stands there.
    card, iban = "4111 1111 1111 1111", "ES91 2100 0418 4502 0005 1332"
    for before, value, after in [
            ("", card, " 12/27"), ("", card, " 123"), ("", card, " 12 27"), ("2 ", card, ""),
            ("", "4111-1111-1111-1111", "-123"), ("", "3782 822463 10005", " 1234"),
            ("", iban, " EUR"), ("", iban, " PAID NOW"), ("", "DE89 3704 0044 0532 0130 00", " EUR"),
            ("AB12 ", card, ""), ("", "293-555-0100", " 2024")]:
        assert hide(before + value + after) == before + hide(value) + after != before + value + after
    assert hide(f"{card} 12/27, {iban} EUR") == f"{hide(card)} 12/27, {hide(iban)} EUR"
    for same in ("4111 1111 1111 1112 12/27", "ES92 2100 0418 4502 0005 1332 EUR",
                 " ".join(str(n) for n in range(1950, 2020))):
        assert hide(same) == same


def test_severity_is_learned_and_ordered(spark):
    bad = ["vile", "rotten", "nasty", "awful"]  # made-up stand-ins for insults
    docs = [(i, prose(i, 40) + (" " + " ".join(bad[:1 + i % 4]) if i % 3 == 0 else ""))
            for i in range(300)]
    docs = spark.createDataFrame([*docs, (300, None), (301, "")], "doc_id long, text string")
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int")
                                                .alias("toxic"))
    model = toxicity.fit_severity(docs, labels)
    assert model.thresholds == sorted(model.thresholds)
    rows = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).collect()
    right = [(r.s.toxic >= 0.5) == (r.doc_id % 3 == 0 and r.doc_id < 300) for r in rows
             if r.doc_id >= 200]
    assert np.mean(right) >= 0.95
    assert model.chances(" ".join(bad)).sum() > model.chances("vile").sum() > model.chances(None).sum()
    none = toxicity.fit_severity(docs, labels.filter("toxic = 0"))
    assert none.chances("vile")[0] < 0.01


def test_main_text_leaves_out_what_surrounds_it():
    long = "This is the story of the house that was on the hill and of those who lived in it. " * 3
    page = (f"<title>t</title><nav><a href=/>Home</a></nav><div class='cookie notice'>{long}</div>"
            f"<div id=content><h2>A hill</h2><p>{long}<p>Fish &amp;\n chips<br>here &lt;b&gt;"
            f"<p>{long}<script>if (a<b) '</p>'</script></div><div class=comments><p>{long}</div>"
            "<footer>&copy; us</footer>")
    assert main_text.main_text(page) == "\n".join(
        ["A hill", long.strip(), "Fish & chips here <b>", long.strip()])
    for empty in (None, "", "<p>", "<!-- x", "<script>never closed"):
        assert main_text.main_text(empty) == ""


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>Story</main></div>",
    "<div class='has-sidebar'><div><article><p>Story</article></div></div>",
    "<article class='post category-social'><p>Story</article>",
    "<main class=has-sidebar><div class=no-sidebar><article><header>Story</header></article></div>",
    "<article><p>Story<section class=comments><article><p>Nice</article></section></article>",
    "<main>Story</main><div class=sidebar><p>More</div><nav><article>Menu</article></nav>"])
def test_articles_in_wrappers_are_main_text(page):
    assert main_text.main_text(page) == "Story"


def test_text_around_an_article_in_a_wrapper_stays_open():
    page = "<div class='has-sidebar'><div><h1>Title</h1></div><main><p>Story</main></div>"
    assert main_text.main_text(page) == "Title\nStory"


def test_links_in_an_article_are_main_text():
    page = ("<ul><li><a href=/>Home</a></ul><article><h1><a href=/s>Story</a></h1><p>Text"
            "<ul><li><a href=/t>Source</a></ul></article>")
    assert main_text.main_text(page) == "Story\nText\nSource"


@pytest.mark.parametrize("text", [
    "Dom stał na wzgórzu, a ludzie, którzy tam mieszkali, rzadko schodzili do wsi. " * 3,
    "Дом стоял на холме, и люди, которые там жили, редко спускались в деревню. " * 3,
    "这座房子坐落在山上,住在那里的人很少下山到村子里去。" * 3])
def test_main_text_in_languages_without_stop_words(text):
    menu = "<ul><li><a href=/>" + text + "</a></ul>"
    notice = "<p>This is the notice that we have to show to all who are on the site. " + "It is so. " * 9
    assert main_text.main_text(f"{menu}<h1>A</h1><p>{text}<p>{text}") == "\n".join(
        ["A", text.strip(), text.strip()])
    assert text.strip() in main_text.main_text(f"<p>{text * 3}{notice}")
    english = "This is the story of the house that was on the hill and of those who lived in it. " * 9
    assert main_text.main_text(f"<p>{english}<p>{'Chair, table, lamp, ' * 9}") == english.strip()


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert jaccard_join.jaccard_components(docs).count() == 0
    assert repeated_text.repeated_spans(docs).count() == 0
    assert text_search.similar_documents(docs, F.lit(True)).count() == 0
    assert vector_tree.nearest_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
