"""Small web pages whose main text is known, from which ``main_text`` learns.

The pages are made up for this purpose: they lay out news, blogs, shops, forums and manuals
as such sites do, with a few words for each text.  The main text stands in double
square brackets.
"""

PAGES = (
    """<html><head><title>Site</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="ad">Buy this now.</div><article><h1>[[A title]]</h1><p>[[First part of it.]]</p><p>[[Second part of it.]]</p></article>
<footer>All rights reserved.</footer></body></html>""",

    """<body><header><div class="logo">The Paper</div><nav class="menu"><a>World</a><a>Sport</a></nav></header>
<div class="cookie-notice"><p>We use cookies to serve you.</p><button>Accept</button></div>
<main><article class="story"><header><h1>[[Rain in spring]]</h1></header><p>[[It rained for days.]]</p>
<aside class="related"><h3>Read more</h3><ul><li><a>Snow in winter</a></li></ul></aside><p>[[Then the sun came.]]</p>
<blockquote>[[We were wet.]]</blockquote><ul><li>[[One street]]</li><li>[[Two cellars]]</li></ul></article>
<section class="comments"><h2>Comments</h2><div class="comment"><p>I was there as well.</p></div></section></main>
<aside class="sidebar"><h3>Popular</h3><p>Most read this week.</p></aside><footer><p>Contact and legal notes.</p></footer></body>""",

    """<body class="single"><div id="page"><div id="header" class="site-header"><h1>My blog</h1><p>Notes on all things.</p></div>
<div id="menu"><ul><li><a>About</a></li></ul></div><div id="content"><div class="post"><h2 class="title">[[On bread]]</h2>
<div class="entry"><p>[[Flour and water.]]</p><div class="advertisement"><p>Cheap ovens here.</p></div><p>[[Bake it long.]]</p>
<pre>[[200 grams]]</pre></div><div class="share"><span>Share this post</span></div></div>
<div id="comments"><h3>Two replies</h3><ol class="comment-list"><li class="comment"><div class="comment-body"><p>Mine was burnt.</p></div></li>
<li class="comment"><div class="comment-content"><p>Mine was good.</p></div></li></ol>
<div id="respond"><form class="comment-form"><p>Leave a reply</p><label>Name</label></form></div></div></div>
<div id="sidebar"><div class="widget"><h3>Archive</h3><p>Posts of last year.</p></div></div>
<div id="footer"><p>Made with care.</p></div></div></body>""",

    """<body><div class="topbar"><p>Call us today.</p></div><div class="navbar"><a>Shop</a><a>Cart</a></div>
<div class="breadcrumbs"><a>Start</a><span>Lamps</span></div><div class="container"><div class="main-content">
<h1>[[Green lamp]]</h1><div class="description"><p>[[It gives a warm light.]]</p><table><tr><th>[[Height]]</th><td>[[40 cm]]</td></tr></table></div>
<div class="newsletter"><p>Sign up for offers.</p><form><input><p>Your address</p></form></div></div>
<div class="recommended"><h2>You may also like</h2><p>A red lamp.</p></div></div>
<div class="popup modal"><p>Ten percent off.</p></div><div class="site-footer"><p>Terms and privacy.</p><p class="copyright">The lamp shop</p></div></body>""",

    """<body><div role="banner"><p>City of Springs</p></div><div role="navigation"><ul><li><a>Services</a></li></ul></div>
<div role="alert" class="notice alert"><p>The office is closed on Monday.</p></div><div role="main"><h1>[[Parking permits]]</h1>
<p>[[You need one in the centre.]]</p><h2>[[How to apply]]</h2><dl><dt>[[Cost]]</dt><dd>[[Ten a month]]</dd></dl>
<form><p>Was this page helpful?</p></form></div><div role="complementary"><p>Other services.</p></div>
<div role="contentinfo"><p>Imprint.</p></div></body>""",

    """<body><table><tr><td class="menu"><p>Old site menu</p><a>Links</a></td><td><h1>[[My garden]]</h1><p>[[Roses grow by the wall.]]</p>
<p>[[Beans need more sun.]]</p></td></tr></table><p class="footer">Last change in May.</p></body>""",

    """<body><div class="masthead"><h2>Daily</h2></div><div class="article-body"><h1>[[Bridge opens]]</h1><p>[[Cars may cross it now.]]</p>
<div class="promo"><p>Subscribe for one euro.</p></div><div class="ad-slot"><p>Fly away.</p></div><p>[[It took six years.]]</p>
<div class="subscribe"><p>Get our letter.</p></div><div class="social follow"><p>Follow us.</p></div><p>[[The old one goes.]]</p>
<footer class="tags"><p>Filed under roads.</p></footer></div><div class="more-stories trending"><h3>More stories</h3><p>Tunnel delayed.</p></div>
<div class="reader-comments discussion"><p>At last, says a reader.</p><div class="reply"><p>I don't think so.</p></div></div>
<div class="gdpr consent banner"><p>Choose what we store.</p></div></body>""",

    """<body><div class="skip-link"><a>Skip to text</a></div><div class="toc sidebar"><p>Chapters of this manual</p></div>
<div class="document"><section><h1>[[Setting up]]</h1><p>[[Unpack the parts.]]</p><div class="note"><p>[[Keep the screws.]]</p></div>
<section><h2>[[Wires]]</h2><p>[[Red goes left.]]</p><figure><figcaption>[[The back side]]</figcaption></figure></section></section></div>
<div class="pagination pager"><p>Next page</p></div><div class="search"><form><p>Find in manual</p></form></div></body>""",

    """<body><div id="wrapper"><div class="login register"><p>Log in or join.</p></div><div class="content-area"><article class="post">
<h1>[[A long walk]]</h1><div class="post-content text"><p>[[We left at dawn.]]</p><p>[[The hills were blue.]]</p>
<aside><p>Our tour guide is for sale.</p></aside><div class="sponsored ads"><p>Boots at half price.</p></div><p>[[We came back late.]]</p></div>
<footer><p>Posted by Kim.</p></footer></article><section id="comments"><article class="comment"><p>What a view.</p></article>
<article class="comment"><footer><p>Guest</p></footer><p>I know that path.</p></article></section></div></div></body>""",

    """<body><div>Some site</div><div><h1>[[Plain page]]</h1><div>[[It has no names at all.]]</div><div>[[Only text in boxes.]]</div>
<p>[[And one paragraph.]]</p></div><div class="warning disclaimer"><p>Use at your own risk.</p></div>
<div class="hidden"><p>Not to be seen.</p></div><div class="overlay cookies"><p>Cookies again.</p></div></body>""",

    """<body><section class="hero banner"><p>Summer sale</p></section><section class="page-content"><h1>[[Our history]]</h1>
<p>[[We began in a shed.]]</p><section><h2>[[Later years]]</h2><p>[[Then came the hall.]]</p></section></section>
<section class="contact form"><form><p>Write to us</p><textarea>Hello</textarea></form></section>
<section class="latest related-posts"><article><h3>News from the hall</h3><p>It has a new roof.</p></article></section></body>""",

    # Names that say nothing of an element's purpose stand around main text here.
    """<body><header><h1>Club of friends</h1><p>Since 1950</p></header><div class="site wrapper container page area inner single hero">
<article class="item latest more story stories contact link tag"><header class="top"><h1 class="title"><a class="link">[[Summer meeting]]</a></h1></header>
<div class="box slot row col panel section block view first last left right"><h3>[[Who came]]</h3><ol class="list reader"><li class="item">[[Old members]]</li>
<li><a>[[New members]]</a></li></ol><h4>[[What we ate]]</h4><p class="lead intro body">[[Soup and bread.]]</p><label>[[A good year]]</label></div></article></div>
<footer><div>Club house, Long Road</div></footer></body>""",

    # Further names of page furniture.
    """<body><div class="nav submenu dropdown"><p>All sections</p></div><div class="nav mobile"><p>Open menu</p></div>
<div class="advert sponsor"><p>Watches on sale</p></div><div class="adsense adbox"><p>Loans for all</p></div>
<div class="privacy legal"><p>How we treat your data</p></div><div class="cookiebar toast"><p>Fine with you?</p></div>
<div class="story"><h3>[[Night train]]</h3><p>[[It left at ten.]]</p><h3>[[On board]]</h3><p>[[Nobody slept.]]</p><h3>[[At last]]</h3>
<p>[[We saw the sea.]]</p><div class="paywall"><p>Pay to read on</p></div><div class="teaser"><p>Day trains are slow</p></div><ul><li>[[Sand]]</li><li>[[Wind]]</li></ul></div>
<div class="feedback rating"><p>Three stars</p></div><div class="poll"><p>Do you like trains?</p></div><div class="donate"><p>Help us</p></div>
<div class="rail aside"><p>Weather and stocks</p></div><div class="signup dialog"><p>Become a member</p></div>
<div class="bottom sitemap"><p>All our pages</p></div><div class="credits"><p>Photos by Lee</p></div><div class="toolbar tool"><p>Print or send</p></div></body>""",
)
