"""Page and vector operators. The pages and archives are made up for the tests."""

import math

import numpy as np
import pytest

from scoutlake.llm import arc, neighbours, pages, topk


@pytest.fixture
def frame(spark):
    return spark.createDataFrame


def test_article_text_of_broken_and_marked_up_pages():
    html = ("<head><title>T</title></head><body class='has-sidebar'><header>Site</header><nav><li>Menu</nav>"
            "<article><header><h1>A &amp;amp; B</h1></header><p>one<br>two <b>three</b><p>four&nbsp;\n five"
            "<script>var t='</p>';</script><div class='comment-list'><p>first!</div></article><aside>x</aside>")
    assert pages.article_text(html) == "A &amp; B\none two three\nfour five"
    assert pages.article_text(None) == pages.article_text("") == ""
    assert pages.article_text("plain < text") == "plain < text"


def test_style_tree_removes_what_repeats_on_a_site(frame):
    rows = [(i, f"http://a.example/{i}", f"<div class=box>Same on all pages</div><div class=c><p>text {i}</div>")
            for i in range(9)] + [(9, None, None), (10, "http://b.example/", "<div class=box>Same on all pages</div>")]
    found = pages.extract_text(frame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["main_text"] for r in found}
    assert texts[3] == "text 3" and texts[9] == "" and texts[10] == "Same on all pages"


def test_classes_do_not_remove_the_article():
    story = "<p>The story, which is long enough.</p>"
    for name in ("post category-social", "tag-search", "category-advertising", "tag-cookies", "post social"):
        assert pages.article_text(f"<article class='{name}'>{story}</article>") == "The story, which is long enough."
    page = ("<div class='sidebar'><article>Teaser</article></div><div class='layout-sidebar'><article class='category-search'>"
            f"{story}<div class='share'>Share</div></article><ol class='comment-list'><li><article class='comment-body'>"
            "A comment that is much longer than the story itself, as it happens.</article></ol></div>")
    assert pages.article_text(page) == "The story, which is long enough."
    assert pages.article_text(f"<div class='content-with-sidebar'>{story}</div>") == "The story, which is long enough."


@pytest.mark.parametrize("odd_layouts", [lambda i: i % 3, lambda i: max(0, i - 297)])
def test_style_tree_prunes_large_sites_with_several_layouts(frame, odd_layouts):
    extra = ["", "<ul class=x><li>list {0}</ul>", "<h2>title {0}</h2>"]
    rows = [(i, f"http://a.example/{i}", "<body><div class=box>Same on all pages</div>" + extra[odd_layouts(i)].format(i)
             + f"<div class=c><p>text {i}</div>") for i in range(300)]
    found = pages.extract_text(frame(rows, "page_id long, url string, html string")).collect()
    assert all("Same" not in r["main_text"] and f"text {r['page_id']}" in r["main_text"] for r in found)


def test_archives_of_both_versions_convert(spark, frame, tmp_path):
    http = "HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    body = "ä" * 60
    size = len((http + body).encode())
    v1, v2 = "URL IP-address Archive-date Content-type Archive-length\n", "URL IP Date Type Code Sum Loc Off File Length\n"
    one = (f"filedesc://1.arc 0 19990101000000 text/plain {8 + len(v1)}\n1 0 own\n{v1}\n"
           f"http://a/ b 1.1.1.1 19990203040506 text/html {size}\n{http}{body}\ndns:a 1.1.1.1 19990203040506 text/dns 2\nhi\n")
    two = (f"filedesc://2.arc 0 19990101000000 text/plain 200 - - 0 2.arc {8 + len(v2)}\n2 0 own\n{v2}\n"
           f"http://b/ 1.1.1.1 20000203040506 text/html 200 - - 0 2.arc {size}\n{http}{body}\n")
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "1.arc").write_bytes(one.encode())
    (tmp_path / "arc" / "2.arc").write_bytes(two.encode())
    records = arc.read_arc(spark, str(tmp_path / "arc"))
    arc.write_warc(arc.to_warc(records, records["date"]), str(tmp_path / "warc"))
    found = {r["url"]: r for r in arc.read_warc(spark, str(tmp_path / "warc")).collect()}
    first, again, dns = found["http://a/ b"], found["http://b/"], found["dns:a"]
    assert (first["record_type"], again["record_type"], dns["record_type"]) == ("response", "revisit", "resource")
    assert again["refers_to_id"] == first["record_id"] and again["payload_digest"] == first["payload_digest"]
    assert bytes(first["payload"]).decode() == body and bytes(again["payload"]) == b"" and bytes(dns["payload"]) == b"hi"
    assert first["date"] == "1999-02-03T04:05:06Z"


def _vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = np.repeat(base[:6], 20, axis=0) + rng.normal(size=(120, 16)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near, base[:40]]))]
    return rows + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16)]


def test_top_scores_equal_brute_force(frame):
    rows = [(i, [int(x * 8) for x in v]) for i, v in _vectors()[:460]]
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    df = frame(rows, "id long, vector array<long>")
    got = sorted(map(tuple, topk.search(df.where("id % 50 = 0"), df, 7).collect()))
    expected = []
    for i in range(0, 460, 50):
        order = [j for j in np.lexsort((ids, -(x @ x[i]))) if j != i][:7]
        expected += [(i, rank, int(ids[j]), int(x[j] @ x[i])) for rank, j in enumerate(order, 1)]
    assert got == expected


def test_links_and_components_equal_all_pairs(frame):
    rows = _vectors()
    found = {r["vec_id"]: r for r in neighbours.near_duplicates(frame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows[:460]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= neighbours.THRESHOLD
    links = linked.sum(axis=1) - 1
    assert sum(found[i]["n_links"] for i in range(460)) >= 0.98 * links.sum()
    assert all(found[i]["n_links"] <= links[i] for i in range(460))
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in (900, 901, 902, 903))


def _tilted(rng, start, cosine):
    """Unit vectors at the given cosine to the rows of ``start``, in random directions."""
    away = rng.normal(size=start.shape)
    away -= (away * start).sum(axis=1, keepdims=True) * start
    return cosine * start + math.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def test_links_between_dense_clouds_join_them(frame):
    rng = np.random.default_rng(8)
    centre = np.eye(32)[:1]
    clouds = [_tilted(rng, np.repeat(c, 30, axis=0), 0.997) for c in (centre, _tilted(rng, centre, 0.925))]
    x = np.concatenate(clouds)
    links = (x @ x.T >= neighbours.THRESHOLD).sum(axis=1) - 1
    assert links.min() > 29 and (x[:30] @ x[:30].T).min() > (x[:30] @ x[30:].T).max()
    df = frame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = sorted(neighbours.near_duplicates(df).collect())
    assert [r["component_id"] for r in found] == [0] * 60
    assert [r["n_links"] for r in found] == links.tolist()


def test_audit_sees_lost_pairs_beside_a_dense_group(frame):
    rng = np.random.default_rng(9)
    alone = rng.normal(size=(100, 32))
    alone /= np.linalg.norm(alone, axis=1, keepdims=True)
    x = np.concatenate([_tilted(rng, np.repeat(np.eye(32)[:1], 200, axis=0), 0.99), alone, _tilted(rng, alone, 0.95)])
    vectors = frame([(i, v.tolist(), 1) for i, v in enumerate(x)], "id long, vector array<double>, copies long")
    dense = [(i, 199) for i in range(200)]
    pairs = [(i, 1) for i in range(200, 400)]
    assert neighbours.audit(vectors, frame(dense + pairs, "a long, links long")) == 1
    assert neighbours.audit(vectors, frame(dense, "a long, links long")) == 0
    assert neighbours.audit(vectors, frame(dense + pairs[:150], "a long, links long")) == 0.75


@pytest.mark.parametrize("count", [10_000, 1_000_000, 100_000_000])
def test_pairs_at_the_threshold_share_a_leaf_in_tables_of_any_size(count):
    rng = np.random.default_rng(10)
    # All lean the same way, as text embeddings do.
    x = rng.normal(size=(3000, 48)) + 0.5
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centre, trees = neighbours.hyperplanes(x[:512], count, 1)
    pairs = x[512:], _tilted(rng, x[512:], neighbours.THRESHOLD)
    together = np.zeros(len(pairs[0]), dtype=bool)
    for planes in trees:
        a, b = (((p - centre) @ planes.T > 0) for p in pairs)
        together |= (a == b).all(axis=1)
    assert together.mean() > 0.96


@pytest.mark.parametrize("page", [
    "<article><header class='entry-header'><h1>Title</h1></header><p>Body</p></article>",
    "<article><h1>Title</h1><section id='discussion'><p>Body</p></section></article>",
    "<article><h2 id='search'>Title</h2><p>Body</p></article>",
    "<article><h1>Title</h1><svg class='i'/><p>Body</p></article>",
    "<article><h1>Title</h1><button-group>Body</button-group></article>",
    "<body><form id='aspnetForm'><nav>Menu</nav><h1>Title</h1><p>Body</p></form></body>",
    "<body><form><nav>Menu, which is long enough</nav><main><h1>Title</h1><p>Body</p></main></form></body>",
])
def test_ordinary_markup_keeps_the_whole_article(page):
    assert pages.article_text(page) == "Title\nBody"


def test_furniture_inside_an_article_goes():
    page = ("<article><h1>Title</h1><form>Your address</form><p>Body</p><div class='share-buttons'>Post it</div>"
            "<section id='comments'>First!</section><footer>Filed under</footer></article>")
    assert pages.article_text(page) == "Title\nBody"
