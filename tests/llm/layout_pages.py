"""Pages in layouts that the training pages do not copy, with the text expected of each. All are made up for the test."""

import re

#: Pages by name; what belongs to the article stands between ⟦ and ⟧, block by block.
PAGES = {
    "encyclopedia": """<html><body class="skin-two-column"><div id="mw-head"><ul><li><a href="/t">Talk</a></li><li><a href="/e">Edit</a></li><li><a href="/h">History</a></li></ul></div>
<div id="bodyContent"><h1>⟦River otter⟧</h1><table class="infobox"><tr><th>⟦Weight⟧</th><td>⟦10 kg⟧</td></tr><tr><th>⟦Diet⟧</th><td>⟦Fish⟧</td></tr></table>
<div class="parser-output"><p>⟦The river otter is a mammal that lives near lakes and rivers.⟧</p><h2>⟦Habitat⟧</h2><p>⟦It digs its den into the bank, often below the roots of a tree.⟧</p><p>⟦Cubs are born in spring and stay with their mother for a year.⟧</p></div></div>
<div id="mw-panel"><h3>Navigation</h3><ul><li><a href="/">Main page</a></li><li><a href="/r">Random page</a></li></ul></div><div id="footer"><p>This page was last changed in May.</p></div></body></html>""",
    "layout table": """<html><body><table width="100%"><tr><td colspan="2"><a href="/"><img src="logo.gif"></a></td></tr><tr><td width="150"><a href="/">Home</a><br><a href="/boats">Boats</a><br><a href="/links">Links</a></td>
<td><h1>⟦How I built a boat⟧</h1><p>⟦Last winter I bought some planks and a book about boats.⟧</p><p>⟦By March the hull was done, and the neighbours came to look at it.⟧</p></td></tr></table></body></html>""",
    "figure": """<body><header><a href="/">The Courier</a></header><main><h1>⟦Bridge opens again⟧</h1><figure><img src="b.jpg"><figcaption>⟦The bridge on Monday morning.⟧</figcaption></figure>
<p>⟦After two years of work the old bridge is open to traffic.⟧</p><p>⟦The town paid for half of the repair, the county for the rest.⟧</p></main><footer>Contact | Imprint</footer></body>""",
    "recipe": """<body><nav><a href="/">Home</a> <a href="/r">Recipes</a></nav><div class="recipe"><h1>⟦Plain pancakes⟧</h1><p>⟦A quick breakfast for four people.⟧</p><h2>⟦Ingredients⟧</h2><ul><li>⟦2 eggs⟧</li><li>⟦300 ml milk⟧</li><li>⟦150 g flour⟧</li></ul>
<h2>⟦Steps⟧</h2><ol><li>⟦Beat the eggs with the milk.⟧</li><li>⟦Stir in the flour and let the batter rest.⟧</li><li>⟦Fry thin cakes in a hot pan.⟧</li></ol></div><div class="newsletter"><p>Get a new recipe every week.</p></div><footer><a href="/i">Imprint</a></footer></body>""",
    "neutral divs": """<body><div><div><a href="/">Start</a> <a href="/a">About</a> <a href="/c">Contact</a></div><div><div><h1>⟦Notes on bees⟧</h1><div>⟦Bees leave the hive when the air is warm enough, at about twelve degrees.⟧</div><div>⟦They find their way by the sun and by landmarks.⟧</div></div></div><div>&copy; 2020 Bee friends</div></div></body>""",
    "misleading names": """<body class="has-sidebar comments-open"><div class="header-fixed layout"><header><a href="/">Home</a></header><div class="col-main with-sidebar"><h1>⟦Why bread rises⟧</h1><p>⟦Yeast eats sugar and gives off a gas that lifts the dough.⟧</p><p>⟦Salt slows the yeast, so bakers add it late.⟧</p></div><aside><h3>Popular</h3><ul><li><a href="/x">Soup</a></li></ul></aside></div></body>""",
    "documentation": """<body><div class="toc-tree"><ul><li><a href="#i">Install</a></li><li><a href="#u">Use</a></li></ul></div><div role="main" class="document"><h1>⟦Using the parser⟧</h1><p>⟦Install the package first, then import it.⟧</p><pre>⟦import parser⟧</pre><p>⟦The function returns a tree of nodes.⟧</p><table><tr><th>⟦Option⟧</th><th>⟦Meaning⟧</th></tr><tr><td>⟦depth⟧</td><td>⟦How far to read.⟧</td></tr></table></div><div class="footer">Built last night.</div></body>""",
    "definition list": """<body><div id="top"><a href="/">Back</a></div><div id="content"><h1>⟦Sailing words⟧</h1><dl><dt>⟦Bow⟧</dt><dd>⟦The front end of a boat.⟧</dd><dt>⟦Stern⟧</dt><dd>⟦The back end of a boat.⟧</dd></dl></div><div id="footer">All rights reserved.</div></body>""",
    "blog with comments": """<body><div class="site-title"><a href="/">My days</a></div><div class="hentry"><h2>⟦A walk in the snow⟧</h2><div class="entry-meta">⟦3 January⟧</div><div class="entry-content"><p>⟦We set out early, before the road was cleared.⟧</p><p>⟦At noon we had soup in the hut and turned back.⟧</p></div></div><div id="comments"><h3>2 comments</h3><ol><li><p>What a lovely walk that must have been!</p></li><li><p>I was there last year, the soup is great.</p></li></ol></div></body>""",
    "old page": """<html><body bgcolor="white"><center><h1>⟦The moon⟧</h1></center>⟦The moon goes round the earth in about four weeks.⟧<p>⟦It always shows us the same side.⟧<p>⟦Tides follow the moon.⟧<hr><a href="index.html">Back to the index</a></body></html>""",
    "news with advert": """<body><div class="masthead"><a href="/">Daily</a></div><ul class="sections"><li><a href="/w">World</a></li><li><a href="/s">Sport</a></li></ul><section class="story-body"><h1>⟦Rain ends dry spell⟧</h1><p>⟦Farmers welcomed the first rain in six weeks on Friday.⟧</p><div class="ad-slot"><p>Save ten percent on boots today.</p></div><p>⟦More rain is expected over the weekend.⟧</p></section><div class="related"><h3>Read also</h3><ul><li><a href="/1">Floods in the north</a></li></ul></div></body>""",
    "bare text": "<body><p>⟦Only one paragraph stands on this page, and nothing else.⟧</p></body>",
    "cookie notice first": """<body><div class="cookie-bar"><p>We use cookies to make this site better for you.</p><button>Accept</button></div><div class="wrapper"><div class="inner"><h1>⟦Opening hours of the library⟧</h1><p>⟦The library is open from nine to six on weekdays.⟧</p><p>⟦On Saturdays it closes at noon.⟧</p></div></div></body>""",
    "sidebar first": """<body><div class="left-column sidebar"><h4>Categories</h4><ul><li><a href="/a">Art</a></li><li><a href="/b">Books</a></li></ul><p>Follow us for more.</p></div><div class="right-column"><h1>⟦A painter of light⟧</h1><p>⟦The painter grew up by the sea and never left the coast.⟧</p><blockquote>⟦I only paint what I see in the morning.⟧</blockquote><p>⟦The pictures hang in three museums.⟧</p></div></body>""",
    "long read with sections": """<body><header><nav><a href="/">Home</a></nav></header><article><header><h1>⟦The last ferry⟧</h1></header><section><h2>⟦The crew⟧</h2><p>⟦Four people run the ferry, day and night.⟧</p></section><section><h2>⟦The route⟧</h2><p>⟦It crosses the bay in forty minutes.⟧</p></section></article><footer><p>Subscribe to our paper.</p></footer></body>""",
    "product text": """<body><div class="navbar"><a href="/">Shop</a><a href="/cart">Cart</a></div><div class="product-page"><h1>⟦Oak table⟧</h1><div class="description"><p>⟦The table is made of solid oak and seats six people.⟧</p><ul><li>⟦Height 75 cm⟧</li><li>⟦Length 180 cm⟧</li></ul></div></div><form action="/mail"><label>Your mail</label><input name="m"></form><div class="footer-links"><a href="/t">Terms</a></div></body>""",
    "minutes in a table": """<body><div id="menu"><a href="/">Council</a> <a href="/m">Minutes</a></div><div id="page"><h1>⟦Minutes of the council⟧</h1><table><tr><td>⟦Item 1⟧</td><td>⟦The budget was approved by nine votes to two.⟧</td></tr><tr><td>⟦Item 2⟧</td><td>⟦The new playground will be built in June.⟧</td></tr></table></div><div id="bottom"><a href="/c">Contact</a></div></body>""",
    "poem": """<body><div class="nav"><a href="/p">Poems</a></div><div class="poem"><h1>⟦Evening⟧</h1><p>⟦The lamps are lit,<br>the street is still,<br>a dog goes home<br>across the hill.⟧</p></div><div class="share"><a href="/f">Share</a></div></body>""",
    "nested table layout": """<body><table><tr><td><table><tr><td><a href="/1">One</a></td></tr><tr><td><a href="/2">Two</a></td></tr></table></td><td><font size="2"><b>⟦Our history⟧</b><p>⟦The firm was founded by two brothers in a small shed.⟧</p><p>⟦Today it has sixty workers and its own railway siding.⟧</p></font></td></tr><tr><td colspan="2">&copy; 1999 Brothers</td></tr></table></body>""",
    "letter": """<body><div class="toolbar"><a href="/print">Print</a></div><div class="letter"><p>⟦Dear friends,⟧</p><p>⟦the summer was long and the harvest is in.⟧</p><p>⟦Come and see us when the leaves turn.⟧</p><p>⟦Yours, Ada⟧</p></div><div class="pager"><a href="/n">Next</a></div></body>""",
    "forum question": """<body><div id="forum-head"><a href="/">Forum</a> <a href="/new">New topics</a></div><div class="thread"><h1>⟦Which glue for wet wood?⟧</h1><div class="question-text"><p>⟦The rail of my boat has come loose, and the wood is still damp.⟧</p><p>⟦Does any glue hold before it dries?⟧</p></div></div><div class="comments-list"><div class="comment"><p>Wait for a dry week, nothing else helps.</p></div></div><div class="pagination"><a href="/2">2</a></div></body>""",
    "press release": """<body class="page two-column"><div id="skip"><a href="#c">Skip to content</a></div><nav><a href="/">Works</a></nav><div id="c"><div class="text-module"><h1>⟦New works opened⟧</h1><p>⟦The company opened its third plant on Tuesday.⟧</p></div><div class="text-module"><p>⟦Two hundred people will work there by the end of the year.⟧</p></div></div><div class="footer-area"><p>The company makes pumps.</p></div></body>""",
    "interview": """<body><div class="banner-top"><p>Half price until Sunday!</p></div><div class="interview"><h1>⟦Five questions for a baker⟧</h1><p><b>⟦When do you get up?⟧</b></p><p>⟦At two in the morning, six days a week.⟧</p><p><b>⟦Do you still like bread?⟧</b></p><p>⟦More than ever.⟧</p></div><div class="tag-list"><a href="/b">bread</a> <a href="/w">work</a></div></body>""",
    "paragraphs without a container": """<body><ul id="menu"><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul><h1>⟦Frost in May⟧</h1><p>⟦A late frost has hurt the apple trees in the valley.⟧</p><p>⟦Growers expect half of the usual harvest.⟧</p><div id="footer">Valley paper</div></body>""",
}


def expected(page: str) -> list[str]:
    """The blocks of the article, in page order."""
    return [" ".join(re.sub("<[^>]*>", " ", part).split()) for part in re.findall("⟦(.*?)⟧", page, re.S)]


def plain(page: str) -> str:
    return page.replace("⟦", "").replace("⟧", "")
