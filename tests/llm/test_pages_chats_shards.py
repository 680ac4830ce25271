"""Main text of pages, conversation snapshots and shard placement."""

from collections import Counter
from time import process_time

import xxhash

from graphmatch.llm import conversations, main_text, sharding

# A made-up page with everything that does not belong to an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>The Site</h1></header><nav><ul><li><a href="/a>b">Home</a></ul></nav>
<div id="cookieNotice">We use cookies, as everyone does, and you may refuse.</div>
<div class="wrap"><div class="text"><h1>A &quot;title&quot;</h1>
<p>First   paragraph, of some length, with <b>bo</b>ld and <a href=x>a link</a>.<p>Second one,<br>with a break; not closed.
<div class="ad">Buy, buy, buy, and buy more of it, today!</div><ul><li>One<li>Two</ul></div>
<div class="sidebar"><p>Other, stories, you, might, like, to, read, here.</p></div>
<div class="comments"><p>Great, really great, I loved it, thanks, all of you.</p></div></div>
<form><p>Leave, please, your name, and address, here.</p></form><script>document.write("<p>no, no, no</p>")</script>
<footer>Imprint, terms, and all that, which nobody reads.</footer>"""
ARTICLE = 'A "title" First paragraph, of some length, with bold and a link. Second one, with a break; not closed. One Two'


def test_article_is_all_that_remains(spark):
    odd = [None, "", "plain < text &amp; more", "<p", "<script>never closed", "<div>" * 3000 + "deep" + "<p>" * 3000]
    pages = spark.createDataFrame([(i, "u", h, 1) for i, h in enumerate([PAGE, *odd])], "page_id bigint, url string, html string, text int")
    texts = [r.text for r in main_text.extract_main_text(pages).orderBy("page_id").collect()]
    assert texts == [ARTICLE, "", "", "plain < text & more", "<p", "", "deep"]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_wrappers_with_telling_names_keep_their_text():
    prose = "<p>Rain fell all day, and the river rose, slowly, to the bridge.</p>" * 3
    menu = '<div class="sidebar"><p>Other, stories, to read.</p></div>'
    for start in ('<div class="page-with-sidebar">', '<article class="post category-social">', '<form id="aspnetForm">'):
        text = main_text.main_text(f"<body>{start}{prose}{menu}")
        assert text.count("river") == 3 and "Other" not in text
    assert main_text.main_text('<p>See the <a href="/hidden-gems" title="id=ad">old mill</a>, if you are near it.</p>') == "See the old mill, if you are near it."


def test_short_sections_and_headings_stay():
    paragraph = "<p>" + "Rain fell all day, and the river rose, slowly, to the bridge. " * 5 + "</p>"
    links = "<div><p><a href=x>Some other story that you may like to read</a></p></div>"
    text = main_text.main_text(f"<div><div>{paragraph * 10}</div><h3>Later</h3><div><p>It stopped.</p></div>{links}</div>")
    assert text.endswith("bridge. Later It stopped.")


def test_comments_and_notices_never_replace_the_article():
    one, six = "<p>Rain fell all day, and the river rose, slowly, to the bridge.</p>", "<p>Great, really great, I loved it, thanks, all of you.</p>" * 6
    text = "Rain fell all day, and the river rose, slowly, to the bridge."
    for other in (f'<div id="disqus_thread">{six}</div>', f'<div class="cookie-consent">{six}</div>'):
        assert main_text.main_text(f"<body><article>{one}</article>{other}") == text
    wrapped = "".join(f'<div class="elementor-widget">{one}</div>' for _ in range(6))
    assert main_text.main_text(f'<body>{wrapped}<div class="sidebar"><p>Other, stories, to read.</p></div>') == " ".join([text] * 6)
    links = "".join(f'<li><a href="/{i}">Another story that you may like</a></li>' for i in range(8))
    assert main_text.main_text(f"<article>{one}<ul><li>One</li></ul><ul>{links}</ul></article>") == f"{text} One"


def test_time_grows_with_the_length_of_broken_pages():
    for piece in ("<p ", "<font>ab <p>cd"):
        times = []
        for copies in (20_000, 80_000):
            start = process_time()
            main_text.main_text(piece * copies)
            times.append(process_time() - start)
        assert times[1] < 10 * times[0] + 0.5


def by_hash(role, text):
    """The hash that orders turns of equal numbers, from the public xxHash library."""
    value = 42
    for part in (role, text):
        value = xxhash.xxh64_intdigest(int(part is None).to_bytes(4, "little"), value)
        value = value if part is None else xxhash.xxh64_intdigest(part.encode(), value)
    return value - (value >> 63 << 64)


def test_turns_with_equal_numbers_have_one_order(spark):
    # Made-up chats: all turns but the last share a number, and odd ones are logged again with one turn more.
    chats = {i: [(0, "user", f"{i // 2}-{j}") for j in range(5)] + [(1, None, "end")] * (i % 2) for i in range(20)}
    table = spark.createDataFrame([(i, *t) for i, turns in chats.items() for t in turns], "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r.text for r in conversations.render_conversations(table).collect()}
    in_order = {i: sorted(turns, key=lambda t: (t[0], by_hash(*t[1:]))) for i, turns in chats.items() if i % 2}
    say = lambda turn: f"<|im_start|>{turn[1] or 'unknown'}\n{turn[2]}<|im_end|>"
    assert found == {i: "\n".join(map(say, turns)) for i, turns in in_order.items()}


def test_snapshots_collapse_to_the_longest(spark):
    # Made-up chats; each letter is a turn.
    chats = {1: "abcd", 2: "ab", 3: "abcd", 4: "abx", 5: "b", 6: "a", None: "q", 7: "ba"}
    rows = [(c, i, "user" if i % 2 == 0 else None, None if t == "x" else t, 0) for c, turns in chats.items() for i, t in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id bigint, turn bigint, role string, text string, position int")
    found = {r.conv_id: r for r in conversations.render_conversations(table).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in found.items()} == {1: (4, 2), 4: (3, 1), 7: (2, 1), None: (1, 1)}
    assert found[7].text == "<|im_start|>user\nb<|im_end|>\n<|im_start|>unknown\na<|im_end|>"
    assert conversations.render_conversations(table.limit(0)).count() == 0


def test_turns_without_conversation_stay_apart(spark):
    # Made-up chats.
    rows = [(None, 0, "user", "p"), (None, 1, "user", "q"), (None, 1, "user", "q"), (None, 2, "user", "r"), (1, 0, "user", "r"), (1, 1, "user", "s")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = sorted((r.conv_id or 0, r.n_turns, r.copies, r.text.count("<|im_end|>")) for r in conversations.render_conversations(table).collect())
    assert found == [(0, 1, 1, 1), (0, 1, 2, 1), (1, 2, 1, 2)]


def test_shards_are_even_and_stable(spark, tmp_out):
    names = [f"s{i}" for i in range(10)]
    full, less = sharding.fill_slots(names), sharding.fill_slots(names[:-1])
    sizes = Counter(full).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 9)
    assert moved < 0.15 * len(full)
    docs = spark.range(5000).selectExpr("nullif(id, 3) doc_id", "'x' shard", "id n").union(spark.range(3).selectExpr("null", "'x'", "id"))
    placed = sharding.assign_shards(docs, names).collect()
    assert len(placed) == 5003 and all(r.shard == names[full[r.slot]] for r in placed)
    sharding.write_shards(docs, f"{tmp_out}/shards", names, files_per_shard=2)
    assert spark.read.parquet(f"{tmp_out}/shards").groupBy("shard").count().count() == 10
    assert sharding.assign_shards(docs.limit(0), names).count() == 0
