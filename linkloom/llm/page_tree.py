"""Structural relationships between page elements, independent of layout wrappers."""

import re

from linkloom.llm.html_blocks import Element, Page

_NUMBER = re.compile("[0-9]+")


def find_block_ancestor(element: Element) -> Element:
    """Return the nearest block-level ancestor, or the element itself if it is the root."""
    return element.parent.block if element.parent else element


class PageTree:
    """Constant-time ancestor and path lookups, precomputed in two passes over the elements.

    A *wrapper* is an element whose blocks are all contained in a single child.
    """

    def __init__(self, page: Page):
        self._last = list(range(len(page.elements)))
        block_counts = [0] * len(page.elements)
        for block in page.blocks:
            block_counts[block.element.number] += 1
        for element in reversed(page.elements[1:]):
            parent_index = element.parent.number
            self._last[parent_index] = max(
                self._last[parent_index], self._last[element.number]
            )
            block_counts[parent_index] += block_counts[element.number]

        self._homes = page.elements[:1]
        self._paths = [0]
        self._named_paths = [0]
        for element in page.elements[1:]:
            ancestor = find_block_ancestor(element)
            is_wrapper = block_counts[ancestor.number] == block_counts[element.number]
            self._homes.append(self.home(ancestor) if is_wrapper else ancestor)
            self._paths.append(hash((self.path(ancestor), element.tag)))
            names = element.names and _NUMBER.sub("", element.names)
            self._named_paths.append(
                hash((self.named_path(ancestor), element.tag, names))
            )

    def holds(self, ancestor: Element | None, element: Element) -> bool:
        """Return whether `element` is `ancestor` or one of its descendants."""
        return (
            ancestor is not None
            and ancestor.number <= element.number <= self._last[ancestor.number]
        )

    def home(self, element: Element) -> Element:
        """Return the nearest block-level ancestor that is not a wrapper."""
        return self._homes[element.number]

    def path(self, element: Element) -> int:
        """Return a hash of the path of block-level tags from the root to the element."""
        return self._paths[element.number]

    def named_path(self, element: Element) -> int:
        """Return a hash like `path` that also includes each element's names, ignoring digits."""
        return self._named_paths[element.number]
