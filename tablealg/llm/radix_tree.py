"""An adaptive radix tree over byte strings of fixed-width items, with totals for every prefix.

Inner nodes choose their layout by the number of branches: up to 4 or 16 in a
list that is searched, up to 48 through an index of 256 bytes, and beyond that a
direct table.  Bytes without a branch are kept in one piece on the way to the
next node.  Since items have a fixed width, only some byte depths end an item;
just these count as prefixes, whether a node or the middle of a piece lies there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

#: Most branches of each layout.
LAYOUTS = (4, 16, 48, 256)
NONE = 255


class Node:
    """``piece`` leads here from the parent's branch and starts with the branching byte.

    ``strings`` counts what ends here, then all below; ``least`` and ``first``
    are the smallest values given for these strings and ``leaves`` the sum.
    """

    __slots__ = ("piece", "layout", "keys", "children", "strings", "least", "first", "leaves")

    def __init__(self, piece: bytes):
        self.piece, self.layout, self.keys, self.children = piece, 4, bytearray(), []
        self.strings, self.least, self.first, self.leaves = 0, None, None, 0

    def child(self, byte: int) -> Node | None:
        if self.layout == 256:
            return self.children[byte]
        at = self.keys.find(byte) if self.layout <= 16 else self.keys[byte]
        return None if at in (-1, NONE) else self.children[at]

    def put(self, node: Node) -> None:
        """Add a child, or replace the one on the same branch."""
        byte = node.piece[0]
        if self.layout == 256:
            self.children[byte] = node
            return
        at = self.keys.find(byte) if self.layout <= 16 else self.keys[byte]
        if at not in (-1, NONE):
            self.children[at] = node
            return
        if len(self.children) == self.layout:
            self._grow()
            self.put(node)
            return
        if self.layout <= 16:
            self.keys.append(byte)
        else:
            self.keys[byte] = len(self.children)
        self.children.append(node)

    def _grow(self) -> None:
        before, self.layout = self.layout, LAYOUTS[LAYOUTS.index(self.layout) + 1]
        if before == 16:
            index = bytearray([NONE]) * 256
            for at, byte in enumerate(self.keys):
                index[byte] = at
            self.keys = index
        elif before == 48:
            table = [None] * 256
            for node in self.children:
                table[node.piece[0]] = node
            self.keys, self.children = bytearray(), table

    def add(self, least: int, first: int, leaf: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.first = first if self.first is None else min(self.first, first)
        self.strings += 1
        self.leaves += leaf


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


class RadixTree:
    """Byte strings made of items of ``width`` bytes each."""

    def __init__(self, width: int):
        self.width, self.top, self.size = width, Node(b""), 0

    def insert(self, string: bytes, least: int, first: int = 0, leaf: int = 0) -> None:
        """Add a string, with values whose minimum or sum is wanted for each of its prefixes."""
        node, at = self.top, 0
        while at < len(string):
            below = node.child(string[at])
            if below is None:
                below = Node(string[at:])
                node.put(below)
                self.size += len(below.piece)
                node = below
                break
            same = common_length(below.piece, string[at:at + len(below.piece)])
            if same < len(below.piece):
                split = Node(below.piece[:same])
                node.put(split)
                below.piece = below.piece[same:]
                split.put(below)
                below = split
            node, at = below, at + same
        node.add(least, first, leaf)

    def prefixes(self) -> Iterator[tuple]:
        """Totals of every prefix of whole items, the empty one included, longer ones first.

        Yields (id, parent's id, items, last item, strings, least, first, leaves);
        the last four are totals of all strings that start with the prefix.  The id
        is a hash of the parent's id and the last item, so it is the same in every
        tree.  Totals are added up in the nodes, so this runs once per tree.
        """
        order, stack = [], [(self.top, ROOT, b"", 0)]
        while stack:
            node, last, rest, depth = stack.pop()
            rest += node.piece
            passed = [(last, None, depth, b"")] if node is self.top else []
            whole = len(rest) - len(rest) % self.width
            for start in range(0, whole, self.width):
                item = rest[start:start + self.width]
                parent, last, depth = last, step(last, item), depth + 1
                passed.append((last, parent, depth, item))
            order.append((node, passed))
            if node.children:
                stack += [(child, last, rest[whole:], depth) for child in node.children if child]
        for node, passed in reversed(order):
            for child in node.children:
                if child:
                    node.strings += child.strings
                    node.leaves += child.leaves
                    node.least = child.least if node.least is None else min(node.least, child.least)
                    node.first = child.first if node.first is None else min(node.first, child.first)
            for own in reversed(passed):
                yield *own, node.strings, node.least, node.first, node.leaves


#: Id of the empty prefix.
ROOT = bytes(16)


def step(parent: bytes, item: bytes) -> bytes:
    """Id of the prefix that continues another by one item."""
    return hashlib.md5(parent + item, usedforsecurity=False).digest()
