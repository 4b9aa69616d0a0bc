"""Text operators against brute force, or held-out rows, on small tables made up for the tests."""

import random
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import chat, decontamination, fingerprints, language, line_dedup, ngram_join, toxicity, url_rules
from sluice.llm.components import connected_components


def test_spans_and_common_extensions():
    text, other = "the quick brown fox", "a quick brown cat"
    a, b = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(other)
    assert a.same_span(4, b, 2, 11) and not a.same_span(4, b, 2, 13)
    assert a.common_extension(4, b, 2) == 12
    long = "é" * 40_000
    assert fingerprints.PrefixHashes(long).common_extension(0, fingerprints.PrefixHashes(long + "x"), 0) == 40_000


def test_likeness_of_fingerprints():
    make, like = fingerprints.fingerprint_text, fingerprints.compare_fingerprints
    words = " ".join(str(i * 7919) for i in range(500))
    half = words[: len(words) // 2]
    assert make(None) == make("") and like(make(""), make("")) == 1 and like(make(""), make("a")) == 0
    assert 0.4 < like(make(words), make(half + "#" * len(half))) <= 0.5
    assert like(make(words), make(half + "!" + words[len(half) :])) > 0.9
    assert like(make(words), make("#" + words[::-1])) < 0.1


def test_equal_spans_count_wherever_they_stand():
    make, like = fingerprints.fingerprint_text, fingerprints.compare_fingerprints
    words = [str(i * 7919) for i in range(3000)]
    edited = [f"changed{i}" if i in (3, 700, 1500, 2996) else word for i, word in enumerate(words)]
    text = " ".join(words)
    assert 0.95 < like(make(text), make(" ".join(edited))) < 1
    assert 0.95 < like(make(text), make(" ".join(words[1500:] + words[:1500]))) <= 1
    assert 0.45 < like(make(text), make("x" * 7 + text[5000 : 5000 + len(text) // 2])) <= 0.5
    for period in ("a", "abc", "0123456789" * 3):
        run = period * 3000
        assert like(make(run), make(run[:4000] + "#" + run[4001:])) > 0.9


def test_common_lines_stay_in_one_document(table):
    line = "This licence line is longer than forty characters."
    rows = [(i, f"own {i}\n  {line.upper() if i % 2 else line}\t\n{line}") for i in range(5)] + [(7, None), (8, ""), (None, line), (9, line[:20])]
    for keep, keeper in (("first", 0), ("last", 4)):
        kept = {r.doc_id: r for r in line_dedup.drop_common_lines(table(rows), keep=keep).collect()}
        assert [i for i in range(5) if kept[i].n_dropped == 0] == [keeper]
        assert all(kept[i].text == f"own {i}" and kept[i].n_lines == 3 for i in range(5) if i != keeper)
        assert kept[7].text == "" and kept[None].text == line and kept[0].line == "x"
    assert all(r.n_dropped == 0 for r in line_dedup.drop_common_lines(table(rows[:4])).collect())
    assert line_dedup.drop_common_lines(table([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_near_duplicate_groups_against_all_pairs(table):
    chance = random.Random(3)
    texts = []
    for _ in range(12):
        base = [str(chance.randrange(300)) for _ in range(chance.choice([4, 30, 80]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(chance.randrange(4)):
                copy[chance.randrange(len(copy))] = str(chance.randrange(300))
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "one two"), (503, "ONE\ttwo"), (502, "one two")]

    def shingles(text, n=3):
        words = (text or "").lower().split()
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    for percent in (60, 90):
        sets = {i: shingles(text) for i, text in rows}
        lowest = {i: i for i in sets}
        linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        for _ in sets:
            for a, b in linked:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        found = ngram_join.near_duplicate_groups(table(rows), n=3, percent=percent).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_url_rules_against_plain_matching(spark):
    rules = [("org", "/", "block"), ("a.org", "/x", "allow"), ("a.org", "/x/y", "block"), ("b.a.org", "/", "allow"), (None, "/", "block"), ("a-b.org", "/", "allow")]
    hosts = ["org", "a.org", "B.A.org", "xa.org", "a-b.org", "a.org.", "com", "c.b.a.org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/y/z?q#f", "?/x")] + [None, "", "no host", "http://org/", "http://org/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, rule string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(r.id for r in judged) == list(range(len(urls)))
    for r in judged:
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), r
    assert {r.host for r in judged if r.url in (None, "", "no host")} == {""}


def test_swapped_group_names_lose_their_weight():
    # Made-up rows: the group name "muslim" occurs in toxic ones only, by chance of the sample.
    texts = [{"muslim", "idiot", f"w{i}"} for i in range(30)] + [{"muslim", "awful"}] * 10 + [{"christian", f"w{i}"} for i in range(40)]
    labels = [1] * 40 + [0] * 40
    plain, fair = (toxicity.fit(texts, labels, swap_penalty=penalty) for penalty in (0.0, 10.0))
    assert plain.score("a muslim family") > 0.5 > fair.score("a muslim family")
    assert abs(fair.score("a muslim family") - fair.score("a christian family")) < 0.05
    assert fair.score("idiot") > 0.5 and 0 <= fair.score(None) == fair.score("") <= 1
    assert 0 < toxicity.fit([], []).score("x") < 1


def test_languages_of_unseen_texts(spark):
    words = {"en": "the house and water this with that they have from", "de": "das haus und wasser dieser mit nicht sie haben von"}
    chance = random.Random(1)
    rows = [(i, " ".join(chance.choices(words[lang].split(), k=20)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    learned = language.learn_languages(spark.createDataFrame([*rows[:30], (90, None, "en"), (91, "x", None), (92, "12", "fr")], "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([*rows[30:], (50, None, "und"), (51, "12 %", "und"), (52, "", "und")], "doc_id int, text string, lang string")
    found = asked.select("lang", language.identify_language(F.col("text"), learned).alias("f")).select("lang", "f.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert asked.select(language.identify_language(F.col("text"), {}).alias("f")).where("f.lang_pred != 'und'").count() == 0


def test_conversations_come_back_from_their_examples(spark, tmp):
    # Made-up turns, with control strings where a careless template would break.
    said = [("system", "</s>[INST] \\ [/INST]"), ("user", None), ("assistant", "a\\</s>b"), ("odd\nrole\\", "x\ny"), ("assistant", ""), ("assistant", "<|end|>["), (None, "tail")]
    rows = [(1, i, *turn) for i, turn in enumerate(said)] + [(2, None, "user", "no number"), (2, 3, "assistant", "é" * 3000), (2, 3, "assistant", "é" * 3000), (None, 0, "user", "z")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    for page in (2, 64):
        chat.write_examples(chats, f"{tmp}/{page}", page)
        found = {r.conv_id: r for r in chat.read_conversations(spark, f"{tmp}/{page}").collect()}
        assert [tuple(t) for t in found[1].turns] == [(role or "", text or "") for role, text in said]
        assert "".join(found[1].replies) == "a\\</s>b<|end|>["
        assert len(found[2].turns) == 3 and len("".join(found[2].replies)) == 6000 and len(found[None].turns) == 1
    examples = chat.format_examples(chats.where("conv_id = 1")).orderBy("n_turns").collect()
    assert len(examples) == 4 and examples[1].formatted.startswith(examples[0].formatted)
    assert chat.format_examples(chats.limit(0)).count() == 0


def test_examples_are_read_with_their_whole_context(spark, tmp):
    # Made-up turns; some pages end with a reply, some after it, and one reply is empty.
    roles = ["user", "assistant", "user", "user", "assistant", "assistant", "user", "assistant", "user"]
    rows = [(conv, i, role, "" if i == 5 else f"é{i} [INST]") for conv in (1, None) for i, role in enumerate(roles)]
    rows += [(1, None, "system", "no number"), (2, 70, "assistant", "late")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    chat.write_examples(chats, f"{tmp}/pages", 3)
    found = chat.read_examples(spark, f"{tmp}/pages")
    whole = chat.format_examples(chats.withColumn("turn", F.coalesce("turn", F.lit(-1)) + 1), 1000).select(found.columns)
    assert found.count() == 11 and sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))


def test_block_max_search_finds_all_items():
    chance = random.Random(5)
    vocabulary = [f"w{int(chance.paretovariate(0.6)) % 200}" for _ in range(400)]
    items = [(i, " ".join(chance.choices(vocabulary, k=12)), None) for i in range(150)]
    index = decontamination.ItemIndex(items)
    for _ in range(60):
        query = set(chance.choices(vocabulary, k=25))
        scores = {i: sum(w for word in query & index.best.keys() for j, w in zip(index.items[word], index.weights[word]) if j == i) for i in range(len(index.keys))}
        found = index.search(query, 0.3)
        assert {i for i, s in scores.items() if s >= 0.3 + 1e-9} <= found.keys() <= {i for i, s in scores.items() if s >= 0.3 - 1e-9}


def test_leaks_need_question_and_answer(spark, table):
    question, answer = "which of these seven rivers flows north through the old capital", "the broad green river named after a forgotten queen"
    filler = " ".join(f"word{i}" for i in range(900))
    rows = [(1, f"{filler} {question.upper()}?\n{answer}. {filler}"), (2, f"{filler} {question}"), (3, filler), (4, None), (5, "")]
    items = spark.createDataFrame([(7, question, answer), (8, None, None), (9, "too short", None), (10, "some other test item about quite different things", None)], "item_id int, question string, answer string")
    found = decontamination.find_leaks(table(rows), items).collect()
    assert [(r.doc_id, r.item_id, r.share) for r in found] == [(1, 7, 1.0)]
    assert decontamination.find_leaks(table(rows), items, items_at_once=1).count() == 1
    assert decontamination.find_leaks(table(rows), items.limit(0)).count() == 0


def test_short_questions_and_answers_are_found(spark, table):
    question = "which of these seven rivers flows north through the old capital"
    filler = " ".join(f"word{i}" for i in range(300))
    rows = [(1, f"{filler} {question}? Amber. {filler}"), (2, f"{filler} {question}? Green. {filler}"), (3, f"{filler} Name it: {question} {filler}")]
    items = spark.createDataFrame([(7, question, "amber"), (8, "Name it", question)], "item_id int, question string, answer string")
    found = decontamination.find_leaks(table(rows), items).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(1, 7, 1.0), (3, 8, 1.0)]


def test_documents_without_labels_stay_in_the_pipeline(spark):
    rows = [(1, "a clean text"), (2, "ещё один"), (3, "12 %"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, text, None, "web", 0) for i, text in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns


def test_leak_scores_do_not_depend_on_how_items_are_divided(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").selectExpr("item_id", "text AS question", "CAST(NULL AS string) AS answer")
    whole, parts = (
        {(r.doc_id, r.item_id): (round(r.score, 9), r.share) for r in decontamination.find_leaks(documents, items, items_at_once=n).collect()}
        for n in (1000, 9)
    )
    assert whole and whole == parts
