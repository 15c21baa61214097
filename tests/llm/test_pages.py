import random

from tradelens.llm import pages

# Web pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var t="</p><p>no";</script></head><body class="comments-open">
<header><p>Site name</p></header><nav><ul><li><a href="/a">A</a></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy!</div>
<article class="post-{n}"><header><h1>Fish &amp; chips</h1></header><p><b>First   <i>par</i>agraph<br>goes on<p>Second: 1 < 2
<div class="share-box">Share</div><ul><li>one<li>two</ul><form>mail <input></form><section id="comments"><p>Nice!</p></section></article>
<aside>More</aside><div class="cookie-notice">Cookies</div><footer>&copy; Site</footer></body></html>"""
TEXT = "Fish & chips\nFirst paragraph goes on\nSecond: 1 < 2\none\ntwo"


def test_article_without_surroundings():
    found = pages.blocks(PAGE)
    assert pages.text_at(found, None) == TEXT
    assert pages.text_at(found, ">body>nowhere") == TEXT
    assert pages.text_at(pages.blocks("<p>cut <b>off"), None) == "cut off"


def test_wrappers_named_like_asides_keep_their_text():
    story, thread = "A long story. " * 20, "<p>A reader's opinion.</p>" * 90
    for wrapper in ["<div class='site has-sidebar'>{}</div>", "<div id='page' class='no-sidebar'>{}</div>", "<form id='f'>{}</form>",
                    "<div class='cookies-ok comments-open'>{}</div>"]:
        for inner in ["<article><p>{}</p></article>", "<div class='text'><p>{}</p></div>"]:
            page = "<body>" + wrapper.format("<div class='sidebar'><p>Archive</p></div>" + inner.format(story)) + "</body>"
            assert pages.text_at(pages.blocks(page), None) == story.strip()
    for comments in [thread, f"<article class='comment-body'>{thread}</article>"]:
        for tag in ["article", "div"]:
            page = f"<body><{tag} class='post'><p>{story}</p></{tag}><div id='comments'>{comments}</div></body>"
            assert pages.text_at(pages.blocks(page), None) == story.strip()


def test_articles_in_several_containers_are_whole():
    story = "A long story. " * 20
    menu = "<body><div class='top'><p>Welcome</p></div>"
    page = f"{menu}<div class='post'><h1>Title</h1><div class='body'><p>{story}</p></div></div></body>"
    assert pages.text_at(pages.blocks(page), None) == f"Title\n{story.strip()}"
    page = f"{menu}<div class='post'><div class='lead'>{story}</div><div class='rest'>{story}</div></div></body>"
    assert pages.text_at(pages.blocks(page), None) == f"{story.strip()}\n{story.strip()}"


def test_pages_follow_the_path_of_their_host(spark):
    template = "<body><div class='intro'><p>{intro}</p></div><div class='story s{n}'><p>{story}</p></div></body>"
    rows = [(i, f"https://x.example.org/{i}", template.format(n=i, intro="short", story="long text " * 20)) for i in range(5)]
    rows += [(5, "https://X.example.org:80/odd", template.format(n=5, intro="an unusually long introduction " * 5, story="brief"))]
    rows += [(6, None, PAGE), (7, "not an address", None), (8, "https://y.example.org/", ""), (8, "https://y.example.org/", ""), (None, None, "<p>" * 5000)]
    table = spark.createDataFrame([(*r, "z", 1) for r in rows], "page_id bigint, url string, html string, host string, path int")
    result = pages.main_texts(table).collect()
    assert len(result) == len(rows)
    found = {r.page_id: r.text for r in result}
    assert found[0] == ("long text " * 20).strip() and found[5] == "brief"
    assert found[6] == TEXT and found[7] == found[8] == found[None] == ""
    assert all(r.n_chars == len(r.text) for r in result)
    assert pages.main_texts(table.where("false")).count() == 0


def test_a_long_page_has_one_vote_like_any_other(spark):
    page = "<body><div class='intro'><p>{intro}</p></div><div class='story'><p>{story}</p></div></body>"
    rows = [(i, f"https://x.example/{i}", page.format(intro="Welcome to the site.", story=f"Story {i}. " * 9)) for i in range(100)]
    rows.append((100, "https://x.example/100", page.format(intro="On and on. " * 9000, story="The end of it.")))
    found = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(found[i] == (f"Story {i}. " * 9).strip() for i in range(100)) and found[100] == "The end of it."


def test_host_paths_equal_a_plain_count_of_votes(spark):
    rng = random.Random(11)
    rows = [(f"https://h{rng.randrange(6)}.example/", "<body>" + "".join(
        f"<div class='{rng.choice('abc')}'><p>{'word ' * rng.choice((0, 1, 5, 60, 3000))}</p></div>" for _ in range(4)) + "</body>") for _ in range(150)]
    votes = {}
    for url, html in rows:
        scores = pages.container_scores(pages.blocks(html))
        for path, score in scores.items():
            host = votes.setdefault(url[8:-1], {})
            host[path] = host.get(path, 0) + (round(1e6 * score / sum(scores.values())) if score else 0)
    found = {r.of_host: r.path for r in pages.host_paths(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {host: max(paths, key=lambda p: (paths[p], p)) for host, paths in votes.items()}
