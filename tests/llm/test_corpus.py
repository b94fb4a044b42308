"""Corpus operators against brute force, exact round trips and held-out labels, with odd rows in every table.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import tables
from recordforge.llm import decontamination, languages, line_cleaning, mixing, near_duplicates
from recordforge.llm import jobs as corpus
from recordforge.llm import repeated_passages, shards, token_files, toxicity, url_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, shard string, row string, host string"
RND = random.Random(5)
VOCABULARY = ["".join(RND.choice("abcdefghilmnoprstuvé") for _ in range(RND.randint(2, 9))) for _ in range(900)]


def prose(n: int, rnd: random.Random = RND) -> str:
    return " ".join(rnd.choice(VOCABULARY) for _ in range(n)).capitalize() + "."


def edited(text: str, n: int) -> str:
    words = text.split(" ")
    for _ in range(n):
        words[RND.randrange(len(words))] = RND.choice(VOCABULARY)
    return " ".join(words)


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "a", "A a", "a\u00a0b", "é  é   é", "\n\n", "🙂🙂 🙂", prose(30_000), "x" * 50_000, "1234 !!"]


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", None if i == 3 else f"s{(i or 0) % 3}", "q", "w", "e", "r") for i, t in zip(ids, texts, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (60, 80, 200, 400, 25)]
    near = [edited(t, k) for t in base for k in (0, 1, 2, 3, 5, 8, 13)]
    return [*odd_texts(), *base, *near, *near[:3], prose(5), prose(5)]


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_by_brute_force(texts, size, percent):
    """(number of shingles, smallest linked row) of each text, from all pairs."""
    sets = []
    for t in texts:
        w = words(fold(t))
        sets.append({tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, texts, size, percent):
    got = near_duplicates.near_duplicates(table(spark, texts), words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (n, x, x == i) for i, (n, x) in enumerate(groups_by_brute_force(texts, size, percent))
    }


def test_large_groups_are_confirmed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 7)
    base = prose(300)
    copies = [edited(base, 1) for _ in range(60)]
    got = near_duplicates.near_duplicates(table(spark, copies)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_links_across_blocks_of_a_large_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 7)
    monkeypatch.setattr(near_duplicates, "PILOTS", 1)
    chain = [prose(200)]
    for k in range(60):  # each is near the one before; some steps are too long for a link
        chain.append(edited(chain[-1], 9 if k % 20 == 19 else 2))
    got = near_duplicates.near_duplicates(table(spark, chain)).collect()
    expected = [x for _, x in groups_by_brute_force(chain, 5, 80)]
    assert 1 < len(set(expected)) < 10
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(expected))


def test_a_repeated_id_does_not_lend_its_texts_to_each_other(spark):
    one, two = prose(100), prose(100)
    docs = table(spark, [one, edited(one, 1), two, edited(two, 1)], [1, 5, 5, 6])
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (5, 1), (5, 5), (6, 5)]


def test_near_duplicates_keep_rows_without_id(spark):
    docs = table(spark, ["same text here", "same text here", "same text here"], [7, None, 9])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["7", "None"] and kept.columns == docs.columns


def test_token_files_round_trip(spark, texts, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*texts, "it's  two\n words\t x", " lead", "trail ", "a<|endoftext|> b", "mixed \n\n lines,, (and) signs_x !?"]
    ids = [i * 7 % 1009 for i in range(len(texts))]
    token_files.write_tokens(table(spark, texts, ids), f"{scratch_dir}/tokens", file)
    got = {r.doc_id: r for r in token_files.read_tokens(spark, f"{scratch_dir}/tokens").collect()}
    whole, start = Tokenizer.from_file(file), 0
    for i, t in sorted(zip(ids, texts, strict=True)):
        coded = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens) == (start, len(coded))
        assert got[i].ids_crc32 == zlib.crc32(np.array(coded, "<u4").tobytes())
        start += len(coded)
    assert len(got) == len(texts)


def test_token_files_of_the_pipeline_are_shuffled(spark):
    docs = table(spark, ["a b", "c d", "e f"] * 100).crossJoin(spark.range(1, 4).withColumnRenamed("id", "copy_no"))
    held = corpus_pipeline.write_token_files(spark, docs, "").orderBy("start").collect()
    ids = [r.doc_id for r in held]
    assert Counter(ids) == {k: 3 for k in range(300)} and [r.start for r in held] == np.cumsum([0, *[r.n_tokens for r in held]])[:-1].tolist()
    assert sum(a == b for a, b in zip(ids, ids[1:], strict=False)) < 20
    assert 350 < sum(a < b for a, b in zip(ids, ids[1:], strict=False)) < 550


def test_edit_distance_matches_plain_table():
    def plain(item, window):
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in window:
            new = [0]
            for k, d in enumerate(item, 1):
                new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (c != d)))
            row, best = new, min(best, new[-1])
        return best

    rnd = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rnd.choice("abc") for _ in range(rnd.randint(1, 30))) for _ in range(2))
        assert decontamination.best_match(a, b)[0] == plain(a, b)


def test_leaks_are_found_with_their_edits(spark):
    item = prose(40)
    typo = item[:50] + "#q" + item[53:120] + item[121:]
    docs = table(spark, [prose(50) + "\n" + item.upper() + " " + prose(9), prose(30) + typo, prose(300), item[: len(item) // 2], *odd_texts()])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, prose(30)), (1, item)], "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1} and found[0].edits == 0 and 0 < found[1].edits <= len(item) // 20
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - 2
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_shared_passages_are_found_whatever_stands_around_them(spark):
    rnd = random.Random(9)
    passages = [prose(55, rnd) for _ in range(40)]
    docs = [f"{prose(rnd.randint(1, 90), rnd)} {p} {prose(rnd.randint(1, 90), rnd)}" for p in passages for _ in range(2)]
    clean = [prose(300, rnd) + "\nAll rights reserved." for _ in range(30)]
    got = repeated_passages.repeated_passages(table(spark, [*docs, *clean, None, ""])).collect()
    assert {r.doc_id for r in got} == set(range(80))
    for r in got:
        p = r.passages[0]
        assert p.first_id == r.doc_id // 2 * 2
        assert docs[r.doc_id].encode()[p.start : p.end].decode().strip() in docs[r.doc_id ^ 1]


def test_url_rules_match_trying_every_rule(spark):
    texts = ["org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/", "a.com/"]
    rules = [url_rules.address_rule(t, "allow" if k % 2 else "block") for k, t in enumerate(texts)]
    urls = [None, "", "://", "no address", "http://ORG/", "http://org", "x://notorg/a", "a://http://b.com/fr/", "http://b.com/FR/", "ftp://a.com?x/fr/"]
    hosts, paths = ["example.org", "www.Example.org", "a.com", "b.a.com", "xa.com", "net"], ["", "/", "/es/x", "/en/12#f", "/en/2", "/fr/?q", "/de/"]
    urls += [f"https://{h}{p}" for h in hosts for p in paths]
    got = url_rules.judge_urls(spark.createDataFrame([(k, u, "x") for k, u in enumerate([*urls, *urls[:9]])], "page_id int, url string, rule string"), rules, default="ask").collect()
    assert len(got) == len(urls) + 9
    for r in got:
        m = re.search(r"://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [t for t in texts if f".{host}".endswith("." + t.split("/")[0]) and path.startswith(t[t.index("/") :])]
        want = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, want)
        assert r.verdict == (rules[texts.index(want)].verdict if want else "ask")


def test_crawl_takes_only_the_allowed_addresses(spark, scratch_dir):
    want = {
        "http://a.org/es/1": ("org/", "allow"),
        "http://www.example.org/es/1": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://a.com/fr/casino": ("com/fr/", "allow"),
        "http://a.com/de/1": ("com/de/", "block"),
        "http://a.net/": (None, "allow"),
    }
    spark.createDataFrame(list(enumerate(want)), "page_id bigint, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = corpus.url_verdicts(spark, scratch_dir).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(want.values()))


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 97, 1000])
def test_shards_are_even_and_reproducible(spark, n):
    docs = table(spark, [f"t{k}" for k in range(n)], [k * k % 1013 if k % 50 else None for k in range(n)])
    got = shards.assign_shards(docs, 7, seed=3)
    rows = got.select("shard", "slot", "doc_id").collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == n and len({(r.shard, r.slot) for r in rows}) == n
    assert all({r.slot for r in rows if r.shard == s} == set(range(k)) for s, k in sizes.items())
    assert not n or max(sizes.values()) - (min(sizes.values()) if n >= 7 else 0) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, shards.assign_shards(docs.repartition(5), 7, seed=3).select("shard", "slot", "doc_id").collect()))


def test_line_counts_match_brute_force_and_bad_lines_go(spark, texts):
    junk = ["Home | News | About | Contact", "w### w$$$ w&&& w%%%"]
    page = "\n".join([prose(40), junk[0], prose(50), junk[1], prose(40)])
    texts = [*texts, page, "\n".join([junk[0]] * 30), "same words " * 60]
    got = {r.doc_id: r for r in line_cleaning.clean_lines(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k + d for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for d in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)
        )
    n = len(texts)
    assert got[n - 3].kept and got[n - 3].clean_text == "\n".join(x for x in page.split("\n") if x not in junk)
    assert not got[n - 2].kept and not got[n - 1].kept


def test_menus_and_lines_of_punctuation_go_but_headings_cost_no_document(spark):
    menu = "\n".join(f"{a} {b}".title() for a, b in zip(VOCABULARY[:60], VOCABULARY[60:120], strict=True))
    body = [prose(40), prose(50)]
    page = "\n".join(["First Part", body[0], "!!! ... ---", "Second Part", body[1]])
    got = {r.doc_id: r for r in line_cleaning.clean_lines(table(spark, [menu, page, "Yes.\n" + body[0]])).collect()}
    assert not got[0].kept and got[0].n_lost_words == 120 and got[0].clean_text == ""
    assert got[1].kept and got[1].n_lost_words == 7 and got[1].clean_text == "\n".join(body)
    assert got[2].clean_text == "Yes.\n" + body[0]


def test_long_notices_go_without_the_text_after_them(spark):
    notice, body = "This site uses cookies " + prose(40), prose(60)
    got = {r.doc_id: r for r in line_cleaning.clean_lines(table(spark, [f"{body}\n{notice}", f"{notice} {body}"])).collect()}
    assert [(got[k].clean_text, got[k].n_lost_words, got[k].kept) for k in (0, 1)] == [(body, 44, True)] * 2


def test_toxicity_on_held_out_labels(spark):
    folder = tables("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model).join(labels.where(held_out), "doc_id")
    right = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.97
    assert toxicity.score(table(spark, odd_texts()), model).where("score between 0 and 1").count() == len(odd_texts())
    decoder = toxicity.Decoder(model.letters)
    assert [decoder.text(t) for t in ("1d10t", "m0r0n", "s t u p i d", "stupiiid", "plain words")] == ["idiot", "moron", "stupid", "stupid", "plain words"]


def test_combined_disguises_are_read(spark):
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    decoder = toxicity.Decoder(toxicity.fit_letters(docs))
    disguised = {  # made up for this test
        "m 0 r 0 n": "moron", "c l 0 w n": "clown", "i.d.1.o.+": "idiot", "a s s": "ass", "idio+": "idiot", "1d10+": "idiot",
        "what a m 0 r 0 n!": "what a moron!", "m0r0n!": "moron!", "idiot***": "idiot***", "the end!": "the end!", "1 0 0": "1 0 0",
    }
    assert decoder.column(pa.array(list(disguised))).to_pylist() == list(disguised.values())


def test_models_without_labels_still_answer(spark):
    docs = table(spark, ["some text", None])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score < 0.5 for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()} == {True}
    found = languages.identify_languages(docs, languages.fit_languages(docs.where("lang is null"))).collect()
    assert {r.lang_pred for r in found} == {"und"}


def test_languages_on_held_out_rows_and_mixed_texts(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.identify_languages(docs.where(held_out), model)
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.98
    odd = {r.doc_id: r.lang_pred for r in languages.identify_languages(table(spark, odd_texts()), model).collect()}
    assert [odd[k] for k in (0, 1, 2, 7, 8, 11)] == ["und"] * 6 and odd[9] != "und"
    one = {r.lang: r.text for r in docs.where("length(text) between 2000 and 4000").groupBy("lang").agg(F.first("text").alias("text")).collect()}
    both = languages.identify_languages(table(spark, [one["fr"] + "\n" + one["de"]]), model).first()
    assert {x.lang for x in both.languages} == {"fr", "de"}


def test_a_text_may_have_more_than_three_languages():
    likely = np.full((240, 6), -90.0)
    likely[np.arange(200), np.arange(200) // 40] = 0
    likely[200:, 2] = 0
    share, chosen = languages.mixture(np.repeat([0, 2], [200, 40]), likely, 3)
    assert chosen.tolist() == [5, 1, 1] and np.allclose(share[0], [0.2] * 5 + [0]) and np.allclose(share[2], np.eye(6)[2])


def test_mixing_follows_the_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit(1).alias("copy_no"))
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs, weights={"small": 0.5, "large": 0.5}), seed=2)
    shares = {r["source"]: r["count"] / 30_000 for r in mixed.groupBy("source").count().collect()}
    assert all(abs(s - 0.5) < 0.02 for s in shares.values())
    counts = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(counts[5] / 3000 - 5**5 * np.exp(-5) / 120) < 0.03
    assert mixed.count() == mixing.mix_sources(docs.repartition(3), mixing.source_rates(docs, weights={"small": 0.5, "large": 0.5}), seed=2).count()
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0


def test_a_tiny_source_may_be_repeated_very_often(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") >= 100, "large").alias("source"))
    rates = spark.createDataFrame([("large", 1.0), (None, 200.0)], "source string, rate double")
    mixed = mixing.mix_sources(docs, rates, seed=2)
    counts = [r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect()]
    assert len(counts) == 100 and abs(np.mean(counts) - 200) < 6 and 130 < np.var(counts) < 290
    assert mixed.where("source is null").distinct().count() == sum(counts)


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates.near_duplicates, repeated_passages.repeated_passages, line_cleaning.clean_lines,
        lambda d: url_rules.judge_urls(d.withColumnRenamed("text", "url"), [url_rules.address_rule("org/", "allow")]),
    ],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_a_text_is_judged_alike_alone_and_among_others(spark):
    docs = [(prose(30), "en"), ("ça fût été où déjà là " * 9, "fr"), ("schön für über größe " * 9, "de")]
    model = languages.fit_languages(spark.createDataFrame(docs, "text string, lang string"))
    short = [random.Random(k).choice([" ", "", "\n"]).join(random.Random(k).choices(["été", "für", "ab", "où", "größe", "x"], k=1 + k % 3)) for k in range(150)]
    together = languages.identify_languages(table(spark, short).coalesce(1), model).collect()
    alone = languages.identify_languages(table(spark, short).repartition(150, "doc_id"), model).collect()
    shuffled = languages.identify_languages(table(spark, short).orderBy("text").coalesce(1), model).collect()

    def answers(rows):
        return {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in rows}

    assert answers(together) == answers(alone) == answers(shuffled)


def test_letter_counts_do_not_depend_on_partitions(spark, texts):
    one, many = table(spark, texts).coalesce(1), table(spark, texts).repartition(17)
    assert np.array_equal(toxicity.fit_letters(one), toxicity.fit_letters(many))


def test_texts_that_share_a_long_line_are_compared_in_few_units(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 20)
    units = []
    confirm = near_duplicates._units
    monkeypatch.setattr(near_duplicates, "_units", lambda placed, own: units.append(confirm(placed, own)) or units[-1])
    line = prose(120)
    docs = [f"{line}\n{prose(80)}" for _ in range(300)]
    docs += [edited(docs[0], 2), edited(docs[150], 3)]
    got = near_duplicates.near_duplicates(table(spark, docs)).collect()
    assert {r.doc_id: r.component_id for r in got if r.component_id != r.doc_id} == {300: 0, 301: 150}
    assert units[0].select("label", "low").distinct().count() > 5 and units[1].count() < 100
