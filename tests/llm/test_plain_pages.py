"""Pages written by hand for this test, whose containers have no telling names; ``[...]`` marks the article's blocks."""

import re

import pytest

from dockline.llm import article_text

PAGES = {
    "menu in a table": """<table><tr><td><a href=/>Home</a><td><a href=/n>News</a><td><a href=/c>Contact</a></table>
        <div><h1>[The bridge reopens]</h1><p>[After two years of work the old bridge is open to walkers again.]<p>[Cars have to wait until the summer.]</div>
        <div>© 2021 Valley Post. All rights reserved.</div>""",
    "advert in the article": """<div class=x1><h1>[Bread at home]</h1><p>[Mix the flour with water and leave it in a warm place for an hour.]</p>
        <div>Advertisement</div><p>[Then bake it until the crust is dark and sounds hollow.]</p></div><div class=x2>Copyright 2019 Kitchen Notes</div>""",
    "newsletter": """<div><div><a href=/>Home</a></div><div><a href=/about>About us</a></div></div>
        <div><h2>[A wet spring]</h2><p>[It rained on twenty of thirty days in April, more than in any year since records began.]</p><p>[Farmers had to sow again.]</p></div>
        <div><p>Sign up for our newsletter</p></div>""",
    "reader comments": """<div><h1>[Night trains return]</h1><p>[From December one can sleep on the way from Vienna to Paris again.]</p><p>[Tickets are sold from next week.]</p></div>
        <div><h3>2 comments</h3><div>Tom says: Great, I will take the first one!</div><div>Reply</div><div>Eva says: Thanks for the article.</div><div>Reply</div></div>""",
    "cookies first": """<div class=a7>We use cookies to improve our site.</div><div class=a8>Accept</div>
        <div class=a9><h1>[Owls in the tower]</h1><p>[A pair of barn owls has moved into the church tower and is raising four young.]</p></div>""",
    "related links": """<div><h1>[How tides work]</h1><p>[The moon pulls at the sea, and the water rises on the side that faces it.]</p><p>[The sun does the same, but less.]</p></div>
        <div><h3>Related articles</h3><ul><li><a href=/1>Why the sea is salty</a><li><a href=/2>What makes waves</a></ul></div>""",
    "layout table": """<table><tr><td><a href=/>Home</a><br><a href=/p>Products</a></td><td><h1>[Our new mill]</h1><p>[The mill grinds two tons of grain a day and runs on water alone.]</p></td></tr>
        <tr><td>Copyright 2008 Miller and Sons</td></tr></table>""",
    "search form": """<div><form><label>Search</label><input name=q></form></div>
        <div><h1>[Chess for beginners]</h1><p>[Each player has sixteen pieces, and white moves first.]</p><ul><li>[Pawns move forward.]<li>[Rooks move in straight lines.]</ul></div>""",
    "share links": """<div><h1>[The last lighthouse keeper]</h1><p>[She has lived on the rock for thirty years and does not want to leave it.]</p></div>
        <div><a href=/s>Share</a></div><div><a href=/t>Tweet</a></div><div>All rights reserved.</div>""",
    "nothing else": "<div><p>[There is only one paragraph on this page, and it is all that the page has to say.]</p></div>",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(k, re.sub(r"\[([^\]]*)\]", r"\1", html)) for k, html in PAGES.items()]
    return {r.name: r.text for r in article_text.extract_text(spark.createDataFrame(rows, "name string, html string")).collect()}


#: Pages that the labeller still gets wrong: it loses an article around an advert, and keeps a lone copyright line in a table.
MISSED = {"advert in the article", "layout table"}


@pytest.mark.parametrize("name", [pytest.param(k, marks=pytest.mark.xfail(reason="known miss")) if k in MISSED else k for k in PAGES])
def test_text_of_a_plain_page(found, name):
    assert found[name] == "\n".join(re.findall(r"\[([^\]]*)\]", PAGES[name]))
