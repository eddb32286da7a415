"""Main text of made-up pages."""

from random import Random

from samples import prose
from turnaround.llm import web_text
from turnaround.llm.web_text import inferred, page_texts, parse, stream, wrapper_of, written


def page(i: int, main: str) -> str:
    related = "".join(f"<li><a href='/{k}'>Link {k}</a></li>" for k in range(i % 5))
    notice = '<div class="cookie-notice"><p>We use cookies</p></div>' if i % 2 else ""
    return (f"<!DOCTYPE html><html><head><title>Page {i}</title><style>p{{}}</style></head><body>{notice}<nav><ul>{related}</ul></nav>"
            f"<!-- <p>hidden</p> -->{main}<aside>See also</aside><section id='comments'><p>Nice text, {i}!</p></section>"
            f"<script>var a = '<p>no</p>';</script><footer>&copy; {i}</footer></body></html>")


def test_main_text_of_templates_with_and_without_marks(spark):
    rows, want = [], {}
    for i in range(40):
        blocks = [prose(1000 * i + k, 30) for k in range(1 + i % 4)]
        body = "".join(f"<p>{b[:20]}<b>{b[20:40]}</b>\n  {b[40:]}</p>" for b in blocks)
        marked = f"<article><h1>Title &amp; {i}</h1>{body}<form><p>Search</p></form></article>"
        plain = f"<div class='left'><p>Menu</p></div><div class='text'><h1>Title &#38; {i}</h1>{body}</div>"
        rows.append((i, f"https://host{i % 2}.example.org/{i}", page(i, plain if i % 2 else marked)))
        want[i] = "\n".join([f"Title & {i}", *[" ".join(f"{b[:40]}\n  {b[40:]}".split()) for b in blocks]])
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == want
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_broken_markup(spark):
    cases = {
        "<p>one<p>two": "one\ntwo", "<article><p>a<br>b &lt;i&gt;</article>": "a b <i>", "<p>open <b>tag": "open tag", "plain text": "plain text",
        "<article><ul><li>x<li>y</ul></article>": "x\ny", "<div " * 500: "", "<div>" * 5000 + "deep": "deep", "<p a='>'>quoted</p>": "quoted",
        "<script>never closed": "", "": "", None: "", "</div></p>after": "after"}
    rows = [(i, f"http://h{i}.example.org", h, "mine") for i, h in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r["page_id"]: r["text"] for r in page_texts(pages).collect()} == dict(enumerate(cases.values()))


def test_odd_rows_and_a_large_host(spark):
    rows = [(None, None, None), (1, None, "<p>a</p>"), (1, None, "<p>a</p>"), (None, "no url", "<p>b</p>")]
    rows += [(i, "http://large.example.org/", f"<main><p>text {i}</p></main>") for i in range(2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_texts(pages).collect()
    assert sorted(r["text"] for r in found) == sorted(["", "a", "a", "b", *[f"text {i}" for i in range(2000)]])
    assert page_texts(pages.limit(0)).count() == 0


def texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, "https://one.example.org/", html) for i, html in enumerate(pages)]
    return [r["text"] for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_later_pages_with_another_layout_keep_their_text(spark):
    usual = [f"<div class='text'><p>{prose(i, 60)}</p></div><div class='end'><p>Made with care</p></div>" for i in range(30)]
    late = [f"<div class='text'><p>{prose(100 + i, 5)}</p></div><div class='story'><p>{prose(200 + i, 80)}</p></div>" for i in range(3)]
    want = [prose(i, 60) for i in range(30)] + [f"{prose(100 + i, 5)}\n{prose(200 + i, 80)}" for i in range(3)]
    assert texts(spark, usual + late) == want


def test_title_and_lead_beside_the_largest_block_stay(spark):
    pages = [f"<body><ul><li>Home<li>News</ul><h1>Title {i}</h1><div class='lead'>{prose(i, 10)}</div><div class='story'><p>{prose(50 + i, 40)}<p>{prose(90 + i, 40)}</div></body>"
             for i in range(5)]
    assert texts(spark, pages) == [f"Title {i}\n{prose(i, 10)}\n{prose(50 + i, 40)}\n{prose(90 + i, 40)}" for i in range(5)]


def test_names_of_other_parts_do_not_drop_what_holds_the_text(spark):
    parts = "<div class='sidebar'><p>Elsewhere</p></div><section id='comments'><article><p>Nice text</p></article></section>"
    for start, end in [("<body class='single has-sidebar'>", "</body>"), ("<body><article class='post comments-open'>", "</article></body>"),
                       ("<body id='no-sidebar'><div class='with-sidebar'>", "</div></body>"), ("<div class='has-sidebar'><article>", "</article></div>")]:
        assert texts(spark, [f"{start}<p>{prose(i, 40)}</p>{parts}{end}" for i in range(2)]) == [prose(i, 40) for i in range(2)]


def test_deep_elements_are_read_like_others(spark):
    inner = f"<p>one</p><p>two</p><nav>Menu</nav><div class='advert'>Buy</div><p>{prose(1, 30)}</p>"
    page = f"<article>{'<div>' * 100}{inner}{'</div>' * 100}<p>after</p></article><p>outside</p>"
    assert texts(spark, [page]) == [f"one\ntwo\n{prose(1, 30)}\nafter"]


def test_a_page_in_a_form_keeps_its_text(spark):
    pages = [f"<body><form id='aspnetForm'><div><p>{prose(i, 50)}</p></div></form><form><p>Search here</p></form></body>" for i in range(3)]
    assert texts(spark, pages) == [prose(i, 50) for i in range(3)]


def test_a_short_article_with_a_header_is_read_alone(spark):
    pages = [f"<header>Site</header><div><p>{prose(i, 90)}</p></div><article><header><h1>Title {i}</h1></header><p>{prose(50 + i, 9)}</p><footer>{i}</footer></article>" for i in range(3)]
    assert texts(spark, pages) == [f"Title {i}\n{prose(50 + i, 9)}" for i in range(3)]


def test_optional_and_repeated_groups_and_slots_are_inferred():
    pages = ["<p>Menu</p><dl><dt>a<dd>b<dt>c<dd>d</dl>", "<p>Menu</p><div>new</div><dl><dt>e<dd>f</dl>", "<p>Menu</p><dl><dt>g<dd>h</dl><ul><li>i</ul>"]
    whole = inferred([written(stream(*parse(page))) for page in pages])
    assert [(g.name, g.optional, g.text is None, g.pages) for g in whole.inner] == [("p", False, False, 3), ("div", True, False, 1), ("dl", False, True, 3), ("ul", True, False, 1)]
    assert [(g.name, g.repeated, g.optional) for g in whole.inner[2].inner] == [("dt", "dt", False), ("dd", "dt", False)]
    assert written(wrapper_of(written(whole))) == written(whole)


def test_every_element_of_a_page_has_a_place_in_the_wrapper():
    random = Random(5)
    pages = ["".join(f"<{tag}>{random.random()}</{tag}>" for tag in random.choices(["p", "h2", "div", "ul", "pre"], k=random.randrange(1, 12))) for _ in range(60)]
    own = [stream(*parse(page)) for page in pages]
    for page, found in zip(pages, own):
        assert sorted(at for group in found.inner for at in group.at) == list(range(1, page.count("</") + 1))
    whole = inferred([written(found) for found in own])
    assert whole.pages == 60 and whole.size == sum(found.size for found in own)
    assert sum(group.size for group in whole.inner) == whole.size


def test_parts_of_a_host_give_one_wrapper(spark, monkeypatch):
    monkeypatch.setattr(web_text, "TOGETHER", 4)
    pages = [f"<div class='text'><p>{prose(i, 60)}</p></div><div class='end'><p>Made with care</p></div>" for i in range(50)]
    assert texts(spark, pages) == [prose(i, 60) for i in range(50)]
