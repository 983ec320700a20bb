"""Tags, class names and phrases that commonly identify page sections. Used to label training pages."""

from typing import NamedTuple


class PageSection(NamedTuple):
    """A type of page section: its semantic tags, keywords in its class names, ids and roles, and typical phrases."""

    tags: tuple[str, ...]
    names: tuple[str, ...]
    phrases: tuple[str, ...] = ()


def _part(tags: str, names: str, phrases: str = "") -> PageSection:
    return PageSection(
        tuple(tags.split()),
        tuple(names.split()),
        tuple(filter(None, phrases.split("; "))),
    )


ARTICLE = _part("article", "article body content entry main post prose story text")
TITLE = _part("header", "header headline title")
LAYOUT = _part(
    "div section",
    "block box col column container grid inner item layout outer page row site wrap wrapper",
)

ADVERT = _part(
    "",
    "ad ads advert advertisement promo sponsor sponsored",
    "Advertisement; Buy now; Sponsored; % off",
)
COMMENTS = _part(
    "",
    "comment comments discussion feedback reader replies reply responses thread",
    "Comments; Leave a comment; Reply; says:; wrote:; hours ago",
)
FOOTER = _part(
    "footer",
    "bottom colophon contentinfo copyright foot footer legal",
    "©; All rights reserved; Contact; Privacy policy; Terms of use",
)
FORM = _part(
    "form",
    "form login newsletter search signup subscribe",
    "Search; Sign up; Subscribe; Your email address",
)
HEADER = _part(
    "header",
    "banner brand header logo masthead top topbar",
    "Skip to content; Sign in; Welcome",
)
MENU = _part(
    "nav",
    "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination",
    "About; Home; Next",
)
NOTICE = _part(
    "dialog",
    "alert consent cookie cookies disclaimer gdpr hidden modal notice overlay popup",
    "Accept all; This site uses cookies; We use cookies; enable JavaScript",
)
SHARING = _part(
    "",
    "byline meta share sharing social tags tools",
    "Follow us; Posted by; Print; Share this; Tags:",
)
SIDEBAR = _part(
    "aside",
    "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "Most read; Read more; Related; You may also like",
)

BOILERPLATE = (ADVERT, COMMENTS, FOOTER, FORM, HEADER, MENU, NOTICE, SHARING, SIDEBAR)
BOILERPLATE_NAMES = frozenset(
    name for section in BOILERPLATE for name in (*section.tags, *section.names)
)
