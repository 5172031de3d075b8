"""URL filters, page text, embeddings and packing on small rows built here."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.bloom import build_bloom
from starloom.llm.html_extraction import extract_main_text, main_text
from starloom.llm.near_vectors import near_vector_groups
from starloom.llm.packing import pack_best_fit, pack_sequences
from starloom.llm.url_filters import SITE_RULES, filter_urls


def test_longest_fitting_rule_decides(spark):
    cases = {
        "http://Example.com/en/a?q#f": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/de/": ("m.www.example.com", "/de/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
        "http://a.net?/fr/": ("a.net", "", None, "allow"),
        "http://com": ("com", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, *cases]], "url string, rule string")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    got = filter_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert {r.verdict for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_bloom_filter_misses_nothing(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(-2 ** 63, 2 ** 63, 5000)
    bloom = build_bloom(spark.createDataFrame([(int(k),) for k in keys], "key long"), "key", len(keys))
    assert bloom.test(keys.view(np.uint64)).all()
    assert bloom.test(rng.integers(-2 ** 63, 2 ** 63, 5000).view(np.uint64)).mean() < 0.02


def test_article_without_page_furniture(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body class='nav'><nav>menu</nav>"
            "<div class='has-sidebar'><article><h1>A &amp; B</h1><p><b>one\n  two<br>three<p>four"
            "<script>x('</p>')</script><div class=comments>reader</div></article></div>"
            "<footer>foot</footer>")
    plain = "<body><div class=x>Same notice</div><div class=y><p>Story {0}<p>More {0}</div><form>f</form>"
    rows = [("http://a.org/1", page), ("http://a.org/2", None), (None, ""), ("http://a.org/3", "<p>cut <b"),
            *[(f"http://b.org/{i}", plain.format(i)) for i in range(5)]]
    got = extract_main_text(spark.createDataFrame([(*r, "old") for r in rows],
                                                  "url string, html string, text string")).collect()
    text = {r.url: r.text for r in got}
    assert text["http://a.org/1"] == "A & B\none two three\nfour"
    assert text["http://a.org/2"] == text[None] == ""
    assert text["http://b.org/3"] == "Story 3\nMore 3"


def texts_of(spark, rows) -> dict:
    pages = spark.createDataFrame(rows, "url string, html string")
    return {r.url: r.text for r in extract_main_text(pages).collect()}


def test_site_tree_decides_on_pages_with_a_marked_article(spark):
    beside = "<body><div class=x><p>Story {0} of this page<p>More {0}</div><article>Teaser {0}</article>"
    inside = "<body><main><div class=x>Same notice</div><div class=y><p>Story {0}<p>More {0}</div></main>"
    got = texts_of(spark, [(f"http://{host}.org/{i}", page.format(i)) for i in range(5)
                           for host, page in (("a", beside), ("b", inside))])
    assert got["http://a.org/3"] == "Story 3 of this page\nMore 3\nTeaser 3"
    assert got["http://b.org/3"] == "Story 3\nMore 3"


def test_copies_of_a_story_do_not_make_it_a_notice(spark):
    page = "<body><div class=date>May {}</div><div class=story><h1>Bridge</h1><p>{}</div><div class=x>{}</div>"
    story = "The council of the town {} wants to build a new bridge over the river."
    notice = "This site is run by volunteers."
    rows = [(f"http://{host}.org/{i}", page.format(i, story.format(max(i - same, 0)), ""))
            for host, n, same in (("two", 2, 2), ("ten", 10, 10), ("most", 200, 180)) for i in range(n)]
    rows += [(f"http://notice.org/{i}", page.format(i, story.format(i), notice)) for i in range(5)]
    got = texts_of(spark, rows)
    for host, i, town in (("two", 1, 0), ("ten", 7, 0), ("most", 3, 0), ("most", 190, 10)):
        assert story.format(town) in got[f"http://{host}.org/{i}"].split("\n")
    assert "Bridge" in got["http://ten.org/7"]
    assert notice not in got["http://notice.org/4"] and story.format(4) in got["http://notice.org/4"]


@pytest.mark.parametrize("page, text", [
    ("<form><div class=menu>Home</div><div><p>A story<p>of a page in a form</div></form>",
     "A story\nof a page in a form"),
    ("<div class='page sidebar-left'><p>A story</div><div class=date>May</div>", "A story\nMay"),
    ("<article class='post category-cookies'><p>A story</article>", "A story"),
    ("<div class=widget><h1>Title</h1><article>Text</article></div><p>" + "long " * 99,
     "Title\nText\n" + "long " * 98 + "long"),
    ("<article>Teaser</article><form><p>" + "story " * 99 + "</form>", "Teaser\n" + "story " * 98 + "story"),
    ("<article>Brief</article><div class=ad>An advert with more words</div>", "Brief"),
    ("<article>Post<div class=comments><article>reader</article></div></article>", "Post"),
    # Made-up comments and notices that are longer than the article.
    ("<article>Post<div class=comments><p>" + "I disagree. " * 99 + "</div></article>", "Post"),
    ("<article>Post</article><div class=comments><p>" + "I disagree. " * 99 + "</div>", "Post"),
    ("<article>Post</article><div id=comments><article>" + "I disagree. " * 99 + "</article></div>", "Post"),
    ("<div class='cookie-notice'>" + "We use cookies. " * 99 + "</div><p>" + "Rain fell. " * 9, ("Rain fell. " * 9).strip()),
    ("<div class='press-notice'><p>The mill closes in May</div><div class=date>May</div>", "The mill closes in May\nMay"),
    ("<form>One</form><form>Two</form>", "One\nTwo"),
    ("<nav>Home</nav><footer>Imprint</footer>", ""),
])
def test_names_never_remove_what_holds_the_content(page, text):
    assert main_text(page, set()) == text


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    seeds = rng.normal(size=(30, 8))
    near = np.concatenate([seeds, seeds[:10] + 0.05 * rng.normal(size=(10, 8)), seeds[:5], 7 * seeds[:3]])
    rows = [(i, [float(x) for x in v], i % 30 % 4) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None), (201, rows[0][1][:7], 0)]
    good = [(i, np.array(v), k) for i, v, k in rows if i < 100 or i == 201]
    links = defaultdict(set)
    for i, v, k in good:
        for j, w, m in good:
            if i != j and k == m and len(v) == len(w) and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w):
                links[i].add(j)

    def smallest(i):
        seen, todo = {i}, [i]
        while todo:
            fresh = links[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        return min(seen)

    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in near_vector_groups(df, 0.93, rows_per_block=10).collect()}
    assert got == {i: (len(links[i]), smallest(i), smallest(i) == i) for i, *_ in rows}
    assert near_vector_groups(df.limit(0), 0.93).count() == 0


def test_packing_is_gapless_and_round_trips(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["", None, "a b c", "Straße <|endoftext|> 12 ", "word " * 500, "x\n\n y" * 300, "short", " " * 6000 + "z"]
    docs = spark.createDataFrame([(i // 2, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    got = pack_sequences(docs, (folder, "byte_bpe_50k"), capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = []
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        want += [(i // 2, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(r[:5] for r in [tuple(x[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32"))
                                  for x in got]) == sorted(want)
    check_sequences([(r.sequence_id, r.offset, r.length) for r in got], 64)


def check_sequences(pieces, capacity):
    held = defaultdict(list)
    for sequence, offset, length in pieces:
        held[sequence].append((offset, length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


@pytest.mark.parametrize("rows_per_task", [400, 100_000])
def test_rounds_fill_sequences_nearly_fully(spark, rows_per_task):
    sizes = np.clip(np.random.default_rng(4).lognormal(3, 1, 2000).astype(int), 1, 100)
    items = spark.createDataFrame([(i, int(s)) for i, s in enumerate(sizes)], "item long, size long")
    got = pack_best_fit(items, 100, rows_per_task).collect()
    assert sorted(r["item"] for r in got) == list(range(len(sizes)))
    used = check_sequences([(r.sequence_id, r.offset, int(sizes[r["item"]])) for r in got], 100)
    assert used <= 1.03 * sizes.sum() / 100 + 1
