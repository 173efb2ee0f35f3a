"""Sharding, address verdicts and chat texts on small rows."""

import hashlib
from collections import Counter, defaultdict

from patrimonia.llm.chat_format import format_conversations, read_back
from patrimonia.llm.sharding import kd_tree_shards
from patrimonia.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, source string, lang string, n_chars long, shard string"


def test_shards_have_equal_bytes_and_whole_slots(spark):
    rows = [(i, "x" * (i * 37 % 90), "hot" if i % 3 else f"s{i % 7}", None if i % 5 else "en", i % 11, "") for i in range(900)]
    rows += [(900, None, None, None, None, ""), (None, "no id", "hot", "en", 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = kd_tree_shards(docs, ["source", "lang", "n_chars"], shards=6).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 4 * 91
    assert len({r.shard for r in kd_tree_shards(docs, ["source"], target_bytes=10_000).collect()}) == 4


def test_shards_of_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en", 1, ""), (2, "b", "s", "en", 1, "")], DOCS)
    assert len(kd_tree_shards(docs, ["source"], shards=16).collect()) == 2
    assert kd_tree_shards(docs.limit(0), ["source"], shards=16).collect() == []


def test_rules_come_before_the_list(spark):
    urls = {
        1: "https://News.Example.COM/en/a", 2: "http://www.example.com/en/a", 3: "http://example.com/fr/", 4: "http://a.net/es/x",
        5: "http://www.a.org:80/p/?b=1&a=2&utm_source=x#top", 6: "https://a.org/p?a=2", 7: None, 8: "a.org/p", 9: "http://notcom/en/",
    }
    pages = spark.createDataFrame([(k, v, "x") for k, v in urls.items()] * 2, "page_id long, url string, host string")
    listed = spark.createDataFrame([("a.org/p",), ("ftp://a.org/p?a=2&b=1",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict, r.listed) for r in judge_urls(pages, listed).collect()}
    assert got == {
        1: ("news.example.com", "/en/a", "example.com/en/", "block", None),
        2: ("www.example.com", "/en/a", "www.example.com/en/", "allow", None),
        3: ("example.com", "/fr/", "com/", "allow", None),
        4: ("a.net", "/es/x", "net/es/", "block", None),
        5: ("www.a.org:80", "/p/", None, "block", True),
        6: ("a.org", "/p", None, "allow", False),
        7: ("", "", None, "allow", False),
        8: ("", "", None, "allow", False),
        9: ("notcom", "/en/", None, "allow", False),
    }
    assert judge_urls(pages, listed.limit(0)).count() == 18 and judge_urls(pages.limit(0), listed).count() == 0


def test_conversations_come_back(spark):
    # Made-up turns; several hold control strings or look escaped.
    turns = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<|", "a\\b<\\\\|", "é\U0001f600\n", "x" * 50_000]
    rows = [(c, i, role, t) for c, role in enumerate(["user", "assistant", "odd\n<|role%0A", None]) for i, t in enumerate(turns)]
    rows += [(9, 0, "assistant", "same"), (9, 0, "assistant", "same")]
    got = read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    by_conv = defaultdict(list)
    for conv, _, role, text in rows:
        by_conv[conv].append((role or "", text or ""))
    want = {}
    for conv, own in by_conv.items():
        learned = "".join(t for r, t in own if r == "assistant")
        want[conv] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got.collect()} == want
