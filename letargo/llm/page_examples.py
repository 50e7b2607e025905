"""Labelled pages that the main-text model learns from; all of them are made up.

``data-main`` marks an element as main text, ``data-rest`` as anything else; both hold
for everything inside until the other one is met. A page starts as rest.
"""

PAGES = (
    """<html><head><title>Ferry timetable</title></head><body>
<header class="site-header"><a href="/">Harbour News</a><form class="search"><input><button>Go</button></form></header>
<nav class="main-nav menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Weather</a></li></ul></nav>
<div class="breadcrumb"><a href="/">Home</a> / <a href="/x">Transport</a></div>
<main data-main><article><h1>New ferry timetable starts in May</h1><p>The island ferry will leave every forty minutes from the first of May, the harbour office said.</p>
<p>Two older boats return to service for the summer. Tickets stay at the same price, and bicycles travel free of charge on weekdays.</p>
<blockquote>We expect shorter queues.</blockquote><div class="ad advert" data-rest>Cheap cabins! <a href="/ad">Book now</a></div><h2>Night service</h2><p>The last boat leaves at midnight.</p><p>Ok.</p></article></main>
<aside class="sidebar related"><h3>Read next</h3><ul><li><a href="/1">Harbour wall repaired</a></li><li><a href="/2">Market day moved</a></li></ul></aside>
<section class="comments" id="comments"><h3>2 comments</h3><div class="comment"><p>I take this boat every day and it is always late, so good luck with that.</p></div><div class="comment reply"><p>Same here.</p></div></section>
<footer class="footer"><p>&copy; Harbour News. All rights reserved.</p><a href="/privacy">Privacy</a></footer></body></html>""",
    """<html><body><div id="cookie-notice" class="notice banner"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<div class="nav"><ul><li><a href="/r">Recipes</a></li><li><a href="/t">Tips</a></li></ul></div>
<div class="content post" data-main><h1>Barley soup</h1><p>Wash the barley and soak it for an hour.</p><ul><li>200 g barley</li><li>Two carrots</li><li>One onion</li></ul>
<p>Fry the onion slowly, add everything else and let it simmer for fifty minutes. Season at the end.</p><table><tr><td>Serves</td><td>four</td></tr></table>
<div class="share social" data-rest><a href="/s1">Share</a> <a href="/s2">Post</a></div></div>
<div class="newsletter subscribe"><form><p>Get a recipe every week.</p><input><button>Subscribe</button></form></div>
<div class="promo sponsor">Knives at half price, this week only.</div><div class="footer"><p>Made in a small kitchen.</p></div></body></html>""",
    """<html><body><nav><ul><li><a href="/1">Start</a></li><li><a href="/2">Archive</a></li></ul></nav><div class="ad">Learn to sail this summer.</div>
<article data-main><h1>Moss on stone walls</h1><p>Moss grows where water stays. A wall that faces north keeps its damp for longer, so it greens first, and the stones beneath change slowly.</p><p>Short note.</p>
<p>Brushing it off helps for a season. Liming the joints helps for ten years, though the work is slow and needs dry weather.</p></article>
<footer>&copy; Walls and gardens &middot; Written by volunteers.</footer></body></html>""",
    """<html><body><header><h1><a href="/">Valley Observatory</a></h1><p>Stars and planets since 1931</p></header>
<main data-main><section class="entry story"><h2>Comet visible before dawn</h2><p>Look east half an hour before sunrise. The comet stands a hand's width above the hills, and binoculars show its tail.</p><pre>RA 10h 20m</pre><p>It fades after the tenth.</p></section></main>
<aside><p>Open days are held on the first Sunday of each month.</p></aside><form class="contact"><label>Your question</label><textarea></textarea></form>
<div class="comments"><ol><li><p>Saw it this morning from the bridge, wonderful sight.</p></li></ol></div><footer><ul><li><a href="/c">Contact</a></li></ul></footer></body></html>""",
    """<html><body><div class="header"><a href="/">Town library</a></div><div class="menu"><a href="/1">Loans</a> <a href="/2">Rooms</a></div>
<div class="article body text" data-main><h1>Reading room closed</h1><div>The reading room stays closed until the new lamps are fitted.</div><div>Books can be collected at the side door from nine to noon.</div>
<figure><figcaption>The room in 1960</figcaption></figure><dl><dt>Phone</dt><dd>Ask at the desk</dd></dl></div>
<div class="sidebar widget"><h3>Popular</h3><a href="/3">Map room</a></div><div class="alert notice">The lift is out of order.</div></body></html>""",
    """<html><body><header class="masthead"><p>Weekly notes on beekeeping</p><nav class="menu"><ul><li><a href="/1">Hives</a></li><li><a href="/2">Honey</a></li></ul></nav></header>
<div class="container"><div class="content entry" data-main><h2>Feeding in autumn</h2><div>Feed early, while the nights are mild.</div><ol><li>Boil the water.</li><li>Stir in the sugar.</li><li>Let it cool.</li></ol><p>Stop once the first frost has come.</p>
<div class="advertisement ads" data-rest><p>Smokers and veils, free delivery.</p></div><p>Check the weight of each hive every week.</p></div>
<aside class="sidebar"><p>Our club meets on Tuesdays.</p><ul><li><a href="/3">Join</a></li></ul></aside></div>
<div class="comments"><h3>Comments</h3><ul class="comment list"><li class="comment"><p>Thanks, this saved my hive last year!</p></li><li class="comment"><p>What about fondant?</p></li></ul><form class="reply"><p>Leave a reply</p><textarea></textarea></form></div>
<footer><p>Written by members of the club.</p></footer></body></html>""",
    """<html><body><div class="notice cookie consent"><p>This page stores small files on your device.</p></div><header><p>City council, official pages</p></header>
<article data-main><header data-rest><p>Published on Monday by the press office</p></header><h1>Bridge works begin</h1><p>The old bridge closes for eleven weeks.</p><h3>Detours</h3><ul><li>Cars use the ring road.</li><li>Buses stop at the market.</li></ul><table><tr><th>Phase</th><th>Weeks</th></tr><tr><td>Deck</td><td>6</td></tr></table>
<aside data-rest><p>Also read: how the bridge was built.</p></aside><p>Walkers can cross at all times.</p><footer data-rest><p>Filed under roads.</p></footer></article>
<section class="comments"><h3>Readers say</h3><div class="comment"><p>Eleven weeks is far too long for such a small bridge.</p></div><div class="comment"><p>At least we can walk.</p></div></section>
<form class="newsletter"><p>News from the council by mail</p><label>Address</label><input></form><footer><div>Town hall, first floor</div></footer></body></html>""",
    """<html><body><nav><div><a href="/">Front page</a></div></nav><div class="ad banner"><p>New boots for the mountains.</p></div>
<main data-main><h1>Three walks near the lake</h1><section><h2>The short one</h2><p>Start at the mill and keep the water on your left.</p><figure><figcaption>The mill in June</figcaption></figure></section><section><h2>The long one</h2><div>It takes all day, so bring food.</div><blockquote><p>The view is worth it.</p></blockquote></section></main>
<aside class="related"><h3>More walks</h3><div>The forest path, the castle path</div></aside><div class="comments"><div class="comment"><div>We did the long one with two children.</div></div></div>
<div class="popup subscribe"><p>Do not miss the next walk.</p></div><footer class="footer"><div><p>Maps by the walking society.</p></div></footer></body></html>""",
)
