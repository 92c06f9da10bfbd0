"""Small labelled pages from which the page model learns.

Each stands for a common layout. An element with the attribute ``content`` is main
text, with all below it; ``other`` ends that. ``{long}``, ``{mid}`` and ``{short}``
become text of that length. All of it is made up.
"""

LONG = "The river rose again on Tuesday, and the people of the lower town moved what they could carry. By noon the water had reached the market, where it stood until the evening. Nobody was hurt, said the mayor, but the bridge will stay closed for a week. "
MID = "The second part of the work begins in spring, when the ground is dry enough to dig. "
SHORT = "Early spring news"

_LINKS = "<ul><li><a>{short}</a></li><li><a>Home</a></li><li><a>About</a></li><li><a>{short}</a></li></ul>"

PAGES = tuple(page.replace("{links}", _LINKS).replace("{long}", LONG).replace("{mid}", MID).replace("{short}", SHORT) for page in (
    "<body><nav>{links}</nav><div class=ad>{short}</div><article content><h1>{short}</h1><p>{long}</p><p>{mid}</p><p>{long}{long}</p></article><footer>{mid}</footer>",
    "<body><nav>{links}</nav><div class=ad>{mid}</div><article content><h1>{short}</h1><p>{short}</p></article><footer>{short}</footer>",
    "<body><nav>{links}</nav><article content>{long}{long}</article><footer>{mid}{mid}</footer>",
    "<body><header><h2>{short}</h2>{links}</header><main><div class='post-content' content><h1>{short}</h1><p>{mid}</p><p>{long}</p><ul><li>{mid}</li><li>{short}</li></ul></div><aside>{links}<p>{mid}</p></aside></main><footer><p>{mid}</p>{links}</footer>",
    "<body><div id=header><div class=menu>{links}</div></div><div id=content content><h1>{short}</h1><p>{long}</p><blockquote><p>{mid}</p></blockquote><p>{long}</p></div><div id=sidebar>{links}<p>{mid}</p></div><div id=footer><p>{mid}</p></div>",
    "<body><div class='cookie-notice'><p>{mid}</p></div><header>{links}</header><article content><header><h1>{short}</h1></header><p>{long}</p><p>{long}</p><aside class=ad other><p>{mid}</p></aside><p>{mid}</p></article><section class=comments><h3>{short}</h3><div class=comment><p>{mid}</p></div><div class=comment><p>{long}</p></div></section><footer>{short}</footer>",
    "<body><div class=top-menu>{links}</div><main content><h1>{short}</h1><section><h2>{short}</h2><p>{long}</p></section><section><h2>{short}</h2><p>{mid}</p><table><tr><td>{short}</td><td>{short}</td></tr></table></section></main><form><p>{short}</p><label>{short}</label></form><footer>{links}</footer>",
    "<body><nav>{links}</nav><article content><h1>{short}</h1><p>{long}</p><p>{mid}</p><div class='related-links' other><h3>{short}</h3>{links}</div><div class='comments' other><p>{mid}</p><p>{long}</p></div></article><div class=newsletter><form><p>{mid}</p></form></div><footer><p>{short}</p></footer>",
    "<body><div class=banner><p>{short}</p></div><div class=wrapper><div class='entry' content><h1>{short}</h1><p>{mid}</p><p>{mid}</p><pre>{mid}</pre></div><div class=widget>{links}</div></div><div class=copyright><p>{mid}</p></div>",
    "<body><div>{links}</div><div content><p>{long}</p><p>{long}{mid}</p><p>{long}</p></div><div><p>{short}</p>{links}</div>",
    "<body><table><tr><td>{links}</td><td content><h1>{short}</h1><p>{long}</p><p>{long}</p></td></tr></table><div class=footer>{short}</div>",
    "<body content><h1>{short}</h1><p>{long}</p><p>{mid}</p>",
    "<body><p content>{long}</p><p content>{mid}</p><footer>{mid}</footer>",
    "<body><div role=alert class=notice><p>{mid}</p></div><nav>{links}</nav><article class=story content><h1>{short}</h1><figure><figcaption>{short}</figcaption></figure><p>{mid}</p><h2>{short}</h2><p>{long}</p><ol><li>{mid}</li><li>{mid}</li></ol></article><div class=share>{short}</div><div id=disqus><p>{mid}</p><p>{mid}</p></div><footer>{mid}</footer>",
    "<body><aside class=sidebar><p>{long}</p>{links}</aside><section class=article-body content><p>{long}</p><p>{short}</p><p>{long}</p></section><div class=sponsored><p>{long}</p></div><div class=subscribe-popup><p>{mid}</p></div>",
    "<body><article content><h1>{short}</h1><p>{mid}</p><p>{long}</p><section id=comments other><h2>{short}</h2><ol><li class=comment><p>{long}</p></li><li class=comment><p>{mid}</p></li></ol></section></article>",
    "<body><nav>{links}</nav><main content><p>{long}</p><ul class=comment-list other><li><p>{mid}</p><p>{mid}</p></li><li><p>{long}</p></li></ul></main><div class=comments><p>{long}</p><form><p>{mid}</p></form></div>",
))
