"""Derive tag-path weights from the semantic hints in a page's markup.

Class names and ids often identify menus, adverts and comments, but they also give false positives, such as a
"content-sidebar-wrap" wrapper or a "side-effects" section. A name therefore never removes an element. It adds a
*penalty* (``doubt``), measured in characters, and the element's weight is ``prose / (prose + doubt)``: the more
non-link text it contains, the less its name matters.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence, Set

from billrelay.llm.html_blocks import HEADING_TAGS, TagPath

# Tags and class, id or role keywords that almost always indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alertdialog breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie disclaimer disqus footer gdpr header masthead modal nav navbar navigation
    newsletter pager pagination popup promo related replies sidebar signup sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Common words that indicate boilerplate only when the rest of the name consists of layout words.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "alert banner cookies copyright dialog foot menu notice reply search share side social".split()
)
_LAYOUT_WORDS = frozenset(
    """area bar block bottom box buttons container icons inner left links list main page panel right site this tools
    top wrap wrapper""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-cookies" describe an element's state or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Penalties in characters. The first offsets a label of two or three words; the second outweighs almost any text.
SLIGHT_DOUBT, GRAVE_DOUBT = 16, 1_000_000
#: The weight of paths outside the element that a page marks up as its article or main content.
OUTSIDE_ARTICLE_WEIGHT = 0.002


class Hints:
    """Markup-based weights for a page's tag paths, which must be ordered parents first.

    ``step`` is the weight of a path's last element, and ``weight`` is that of the whole path. ``blocks`` and ``prose``
    are subtree totals. ``wrappers`` holds the ancestors of headlines, ``in_article`` the paths inside an article, and
    ``in_furniture`` those inside definite boilerplate. ``declared`` holds the elements accepted as the article or
    main content, and ``headlines`` the trusted ``h1`` paths.
    """

    def __init__(self, paths: Sequence[TagPath]) -> None:
        self.blocks = Counter()
        self.prose = Counter()
        self.wrappers = set()
        self._around_article = set()
        for path in reversed(paths):
            for totals, count in ((self.blocks, path.blocks), (self.prose, path.prose)):
                totals[path] += count
                totals[path.parent] += totals[path]
            if (
                path in self._around_article
                or _is_main(path)
                or (_is_article(path) and path in self.wrappers)
            ):
                self._around_article |= {path, path.parent}
            if path in self.wrappers or path.tag == "h1":
                self.wrappers.add(path.parent)

        root = paths[0]
        self.step, self.weight = {root: 1.0}, {root: 1.0}
        self.in_article = set()
        self.in_furniture = set()
        self._in_story = set()
        self._label_boxes = set()
        for path in paths[1:]:
            if path.parent in self.in_article or _is_article(path):
                self.in_article.add(path)
            if (
                path.parent in self._in_story
                or path in self.in_article
                or _is_main(path)
                or _has_name_keyword(path, _ARTICLE_WORDS)
            ):
                self._in_story.add(path)
            if path.parent in self.in_furniture:
                self.in_furniture.add(path)
            self.step[path] = (self.prose[path] + 1) / (
                self.prose[path] + 1 + self._doubt(path)
            )
            self.weight[path] = self.weight[path.parent] * self.step[path]

        self.declared = set()
        for predicate in (_is_main, _is_article):
            self._favour(paths, self._believable(filter(predicate, paths)))
        self.headlines = self._believable(path for path in paths if path.tag == "h1")

    def _doubt(self, path: TagPath) -> float:
        if path.tag == "form":
            # Some sites wrap the whole page in one form.
            self._label_boxes.add(path)
            wraps_page = path in self.wrappers or path in self._around_article
            return (
                0
                if wraps_page
                else SLIGHT_DOUBT * (self.prose[None] - self.prose[path])
            )
        definite, likely, possible = _match_boilerplate_words(path)
        is_title = path in self._in_story or path.tag in HEADING_TAGS
        if (
            definite | likely == {"header"}
            and is_title
            and not _has_name_keyword(path, {"site"})
        ):
            self._label_boxes.update([path] if path.is_container else [])
            return 0
        if path in self._around_article:
            return 0
        if definite:
            self.in_furniture.add(path)
        # Wrapper and article names often also mention adjacent boilerplate.
        if definite or (
            likely and path not in self.wrappers and not _is_also_content(path, likely)
        ):
            return GRAVE_DOUBT
        # Besides the title, a page-wide form or article header may hold a lead paragraph, or only labels and a byline.
        beside_title = (
            path.parent in self._label_boxes
            and path.tag not in HEADING_TAGS
            and path not in self.wrappers
        )
        return (
            SLIGHT_DOUBT
            if (possible - likely and path.tag != "span") or beside_title
            else 0
        )

    def _believable(self, paths: Iterable[TagPath]) -> set[TagPath]:
        return {
            path
            for path in paths
            if (path.blocks or self.prose[path]) and self.weight[path] > 0.5
        }

    def _favour(self, paths: Sequence[TagPath], content_roots: set[TagPath]) -> None:
        """Teasers and comments are marked up as articles too, but they do not hold the page's headline."""
        content_paths = set(content_roots)
        for path in paths:
            if path.parent in content_paths:
                content_paths.add(path)
        headlines = self._believable(path for path in paths if path.tag == "h1")
        if content_paths and (not headlines or headlines & content_paths):
            self.declared.update(
                path for path in content_roots if path.parent not in content_paths
            )
            for path in set(paths) - content_paths:
                self.weight[path] *= OUTSIDE_ARTICLE_WEIGHT

    def own_text_weight(self, path: TagPath) -> float:
        """Return the weight of an element's direct text, applied on top of the element's own weight."""
        return (
            path.prose / (path.prose + SLIGHT_DOUBT)
            if path in self._label_boxes
            else 1.0
        )


def _is_article(path: TagPath) -> bool:
    return path.tag == "article" or "articleBody" in path.names


def _is_main(path: TagPath) -> bool:
    return path.tag == "main" or "main" in path.names.split()


def _words(names: str) -> set[str]:
    return (
        set(map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))))
        if names
        else set()
    )


def _has_name_keyword(path: TagPath, keywords: Set[str]) -> bool:
    return not keywords.isdisjoint(_words(path.names))


def _is_also_content(path: TagPath, boilerplate_words: set[str]) -> bool:
    """Return whether an element with a boilerplate keyword in a longer name is also marked as content."""
    if boilerplate_words == {"sidebar"} and _has_name_keyword(path, {"content"}):
        return True
    return "comment" not in boilerplate_words and (
        _is_article(path) or not _ARTICLE_WORDS.isdisjoint(path.names.split())
    )


def _match_boilerplate_words(path: TagPath) -> tuple[set[str], set[str], set[str]]:
    """Return the element's definite, likely and possible boilerplate keywords. Anchors are a weaker signal."""
    definite = {path.tag} & _BOILERPLATE_TAGS
    likely = set()
    possible = set()
    for name, is_anchor in (
        *((name, False) for name in path.names.split()),
        (path.anchor, True),
    ):
        words = _words(name) - _LAYOUT_WORDS
        only_boilerplate = not words - _BOILERPLATE_WORDS - _AMBIGUOUS_BOILERPLATE_WORDS
        if only_boilerplate or not is_anchor:
            likely |= words & _BOILERPLATE_WORDS
            possible |= (
                words & _BOILERPLATE_WORDS | words & _AMBIGUOUS_BOILERPLATE_WORDS
            )
        if only_boilerplate and not is_anchor:
            definite |= words
    return definite, likely, possible
