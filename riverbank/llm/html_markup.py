"""Names in web pages that tell the article from what surrounds it."""

import re

#: Elements whose text belongs to the sentence around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr img".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title noscript template iframe svg math xmp".split())
#: Elements that hold no part of an article.
OUTSIDE = frozenset("head nav footer aside form button select option dialog menu object audio video canvas".split()) | RAW
#: An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: An open element of the same kind ends where one of these begins.
NOT_NESTED = frozenset("li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text, not sections of a page.
PROSE = HEADINGS | frozenset("p blockquote pre".split())

def _words(*words: str) -> re.Pattern:
    """Matches any of the words in a class, id or role, also between hyphens."""
    return re.compile(rf"(?:^|[^a-z])(?:{'|'.join(words)})(?![a-z])")


_HEADER = "header|masthead|widget"
#: Sections that often hold articles of their own, which aren't the page's.
_OTHER_TEXTS = "ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|cookies?|consent|gdpr|comments?|commentlist|disqus|replies|respond|related|recommended"
_SURROUNDINGS = (
    "banner|notices?|alert|popup|modal|overlay|sidebar|side-bar|aside|menu|nav|navbar|navigation|breadcrumbs?|footer|share|"
    "sharing|social|newsletter|subscribe|subscription|signup|login|search|toolbar|pagination|pager|complementary|contentinfo"
)
#: Words in a class, id or role that mark what is no part of the article.
OUTSIDE_NAMES = _words(_HEADER, _OTHER_TEXTS, _SURROUNDINGS)
#: The same inside an article, where a header holds its title and page builders call any paragraph a widget.
OUTSIDE_NAMES_IN_ARTICLE = _words(_OTHER_TEXTS, _SURROUNDINGS)
OTHER_TEXTS_NAMES = _words(_OTHER_TEXTS)
#: Words in a class, id or role that mark the article where no element does.
ARTICLE_NAMES = re.compile(r"(?:^|[^a-z])(?:article|articlebody|article-body|post|post-content|entry|entry-content|story|main|content)(?![a-z])")
