"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has a high character-to-tag ratio and little link text. Each element is scored with its own density and the sum
of its children's densities. The container with the largest sum is the top candidate. The minimum density on the path
from it to the body is the threshold that other regions must reach to count as content. An ``article`` element around
the top candidate is only a hint: prose in it, or in sibling articles, is kept even below the threshold.

Density cannot distinguish a short article from an advert of the same length, so elements whose markup identifies them
as boilerplate (menus, adverts, comments and so on) are excluded first. Regions away from the top candidate are also
excluded if they contain only widgets ending in a link such as "Accept" or "Reply". No region is excluded based on size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from newsloom.llm.batches import map_texts
from newsloom.llm.html_tree import HEADING_TAGS, Element, Page
from newsloom.llm.words import decode_texts

# Elements that can hold a whole article, as opposed to one of its paragraphs.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("div dl ol section table ul".split())
_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe""".split()
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "category-social" describe the article instead of naming a part of the page.
_DESCRIPTIVE_NAME = re.compile(r"(?:^|[-_])(?:has|with|no|category|tag)[-_]")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Non-paragraph block elements that can contain prose.
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())


def extract_main_text(html: Column | str) -> Column:
    """Extract each page's main text as a single line, with blocks in document order and whitespace collapsed.

    There is no limit on page length or nesting depth. Null, empty, textless and boilerplate-only pages return an empty
    string. Ties in density sum are broken by document order.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array(map(extract, decode_texts(pages)), pa.string())

    return map_texts(html, extract_batches, "string")


def extract(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html.removeprefix("\ufeff"))
    is_content = [*Densities(page).content(), True]
    return " ".join(
        "".join(text for index, text in page.runs if is_content[index]).split()
    )


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted up for link-free text and down to 0 for text that is all links."""
    if not n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    link_chars = max(n_link_chars, 1)
    non_link_chars = max(n_chars - n_link_chars, 1)
    log_base = math.log(
        n_chars / non_link_chars * link_chars + page_link_ratio * n_chars + math.e
    )
    return (
        n_chars
        / n_tags
        * math.log(max(n_chars / link_chars * n_tags / max(n_links, 1), 1), log_base)
    )


class Densities:
    """Per-element counts, ``density`` and ``density_sum``, indexed by element number. Boilerplate is excluded."""

    def __init__(self, page: Page):
        self._elements = elements = page.elements
        self._runs = page.runs
        self._article, self._in_link, self._furniture = self._context()
        self._count()
        if self._spare_wrappers():
            self._count()
        link_ratio = self.link_characters[0] / max(self.characters[0], 1)
        counts = zip(self.characters, self.tags, self.link_characters, self.links)
        self.density = [
            composite_density(*element_counts, link_ratio) for element_counts in counts
        ]
        # Treat a container's direct text as an additional child.
        self.density_sum = [
            (
                composite_density(
                    e.characters, 1, e.characters * in_link, 0, link_ratio
                )
                if e.tag in _CONTAINER_TAGS
                else 0.0
            )
            for e, in_link in zip(elements, self._in_link)
        ]
        for element in elements[1:]:
            self._furniture[element.number] |= self._furniture[element.parent.number]
            if not self._furniture[element.number]:
                self.density_sum[element.parent.number] += self.density[element.number]

    def content(self) -> list[bool]:
        """Return a mask of the elements whose direct text is part of the main content."""
        candidates = self._peaks()
        top_candidate = self._elements[candidates[0]]
        path, element = set(), top_candidate
        while element:
            path.add(element.number)
            element = element.parent
        regions = self._regions(top_candidate, path, candidates)
        is_content = [0 in regions]
        for element in self._elements[1:]:
            in_region = element.number in regions or is_content[element.parent.number]
            is_content.append(
                in_region
                and not self._furniture[element.number]
                and not self._is_link_list(element)
            )
        for index in path:
            is_content[index] |= self._article[index] > 0 and not self._is_link_list(
                self._elements[index]
            )
        return is_content

    def _regions(
        self, top_candidate: Element, path: set[int], candidates: list[int | None]
    ) -> set[int]:
        """Select the top candidate and the subtrees off its path that reach the threshold or continue the article."""
        threshold = min(self.density[index] for index in path)
        article = self._elements[
            self._article[top_candidate.number] or top_candidate.number
        ]
        while (
            article.parent
            and self.characters[article.parent.number]
            == self.characters[article.number]
        ):
            article = article.parent
        earlier = self._elements[: top_candidate.number]
        headline = max(
            (
                e.number
                for e in earlier
                if e.tag == "h1" and not self._furniture[e.number]
            ),
            default=math.inf,
        )
        regions = {top_candidate.number}
        has_non_widget_text = self._outside_widgets()
        for element in self._elements[1:]:
            index, parent = element.number, element.parent.number
            if parent not in path or index in path or parent == top_candidate.number:
                continue
            is_nearby = element.parent is article.parent or parent >= article.number
            is_prose = self._prose[index] == self.characters[index]
            # Density grows with length, so also check the density sum to retain short, prose-only regions.
            is_dense = (
                max(
                    self.density[index],
                    is_prose * self.density_sum[candidates[index] or index],
                )
                >= threshold
            )
            same_markup = (
                element.tag == top_candidate.tag
                and element.attributes == top_candidate.attributes
            )
            same_markup = same_markup and (
                top_candidate.attributes or top_candidate.tag == "section"
            )
            is_continuation = (
                element.tag == "h1"
                or is_nearby
                and (same_markup or is_prose and parent)
            )
            is_intro = (
                is_prose
                and index < top_candidate.number
                and (is_nearby or index > headline)
            )
            in_article = (
                is_nearby
                and self._article[top_candidate.number]
                and self._is_article_text(element, candidates[index])
            )
            if (
                is_continuation
                or is_intro
                or in_article
                or is_dense
                and (is_nearby or has_non_widget_text[index])
            ):
                regions.add(index)
        return regions

    def _is_article_text(self, element: Element, candidate: int | None) -> bool:
        """Return whether an element is part of an article and, if it is a non-article container, mostly prose."""
        mostly_prose = 2 * self._prose[element.number] > self.characters[element.number]
        is_non_prose_container = (
            element.tag in _CONTAINER_TAGS
            and element.tag != "article"
            and not mostly_prose
        )
        return (
            self._article[candidate or element.number] > 0
            and not is_non_prose_container
        )

    def _outside_widgets(self) -> list[bool]:
        """Return a mask of the elements that contain text outside headings and widgets.

        A widget is a container with at most one paragraph that ends in its own link, such as "Accept" or "Reply".
        """
        last_run = [-1] * len(self._elements)
        for position, (index, text) in enumerate(self._runs):
            if text.strip():
                last_run[index] = position
        has_text = [
            e.characters > 0 and self._elements[e.block].tag not in HEADING_TAGS
            for e in self._elements
        ]
        n_paragraphs = [
            int(e.tag in ("p", "br") or e.block == e.number and has_text[e.number])
            for e in self._elements
        ]
        for element in self._elements[:0:-1]:
            index = element.number
            parent = element.parent.number
            if (
                has_text[index]
                and element.tag in _CONTAINER_TAGS
                and n_paragraphs[index] <= 1
            ):
                last_element = self._elements[self._runs[last_run[index]][0]]
                has_text[index] = not (
                    self._in_link[last_element.number] and last_element.block == index
                )
            if not self._furniture[index]:
                has_text[parent] |= has_text[index]
                last_run[parent] = max(last_run[parent], last_run[index])
                n_paragraphs[parent] += n_paragraphs[index]
        return has_text

    def _peaks(self) -> list[int | None]:
        """Return the index of the container with the largest density sum in each element's subtree."""
        sums = self.density_sum
        best = [
            (
                e.number
                if e.tag in _CONTAINER_TAGS and not self._furniture[e.number]
                else None
            )
            for e in self._elements
        ]
        for element in self._elements[:0:-1]:
            candidate = best[element.number]
            current = best[element.parent.number]
            if candidate is not None and (
                current is None
                or (sums[candidate], -candidate) > (sums[current], -current)
            ):
                best[element.parent.number] = candidate
        return best

    def _is_link_list(self, element: Element) -> bool:
        mostly_links = (
            self.link_characters[element.number] > 0.7 * self.characters[element.number]
        )
        return mostly_links and element.tag in _LIST_TAGS

    def _context(self) -> tuple[list[int], list[bool], list[bool]]:
        """Return each element's outermost enclosing article (0 if none), in-link flag and boilerplate flag."""
        article = [0]
        in_main = [False]
        in_link = [False]
        is_boilerplate = [False]
        for element in self._elements[1:]:
            article.append(
                article[element.parent.number]
                or element.number * (element.tag == "article")
            )
            in_link.append(in_link[element.parent.number] or element.tag == "a")
            in_main.append(in_main[element.parent.number] or element.tag == "main")
            is_boilerplate.append(
                _is_boilerplate(element, in_article=article[-1] > 0 or in_main[-1])
            )
        return article, in_link, is_boilerplate

    def _count(self) -> None:
        self.characters = [element.characters for element in self._elements]
        self.link_characters = [
            n * in_link for n, in_link in zip(self.characters, self._in_link)
        ]
        block_tags = [self._elements[element.block].tag for element in self._elements]
        counts = zip(self.characters, block_tags, self._in_link)
        self._prose = [
            n * (tag in _PROSE_TAGS or tag in _ITEM_TAGS and not in_link)
            for n, tag, in_link in counts
        ]
        self.tags, self.links = [0] * len(self._elements), [0] * len(self._elements)
        for element in self._elements[:0:-1]:
            index = element.number
            parent = element.parent.number
            if not self._furniture[index]:
                self.characters[parent] += self.characters[index]
                self.link_characters[parent] += self.link_characters[index]
                self._prose[parent] += self._prose[index]
                self.tags[parent] += self.tags[index] + 1
                self.links[parent] += self.links[index] + (element.tag == "a")

    def _spare_wrappers(self) -> bool:
        """Unflag wrappers misclassified as boilerplate, such as a page-wide form, and return whether any were found.

        A wrapper contains the main element or the headline, and has more text than the rest of the page.
        """
        with_h1_or_main = {e.number for e in self._elements if e.tag in ("h1", "main")}
        changed = False
        for element in self._elements[:0:-1]:
            index = element.number
            if index not in with_h1_or_main:
                continue
            if self._furniture[index] and element.tag in _CONTAINER_TAGS:
                if changed or self.characters[index] > self.characters[0]:
                    self._furniture[index], changed = False, True
            if not self._furniture[index]:
                with_h1_or_main.add(element.parent.number)
        return changed


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether an element's markup identifies it as boilerplate. An article's own header counts as content."""
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.tag == "form"
        or element.tag == "header"
        and not in_article
    ):
        return True
    if not element.attributes or element.tag == "main":
        return False
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(element.attributes)
    }
    names = f"{attributes.get('class', '')} {'' if element.tag in HEADING_TAGS else attributes.get('id', '')}".split()
    words = {
        word.lower()
        for name in names
        if not _DESCRIPTIVE_NAME.search(name)
        for word in _NAME_WORD.findall(name)
    }
    return (
        not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in words and not in_article)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
