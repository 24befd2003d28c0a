"""A compacted trie of sequences whose prefixes are known by fingerprint, with search by fat depths (a Z-fast trie).

A node stands for a run of depths (top, end] along which sequences don't part. It is filed under the fingerprint of
one of them, its handle: the depth in that run which the highest power of two divides. A sequence finds the node
where it leaves the trie in a number of look-ups that grows with the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

Key = tuple[int, int]


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Path:
    """A sequence: `keys[first + i]` is the fingerprint of its first `start + i` items, up to depth `end`.

    `sizes` holds, in the same places, the size of the items so far.
    """

    __slots__ = ("keys", "sizes", "shift", "start", "end")

    def __init__(self, keys: list[Key], sizes: list[int], first: int, start: int, end: int):
        self.keys, self.sizes, self.shift, self.start, self.end = keys, sizes, first - start, start, end

    def key(self, depth: int) -> Key:
        return self.keys[self.shift + depth]


class Node:
    __slots__ = ("parent", "top", "end", "path", "owner", "first", "second")

    def __init__(self, parent: Node | None, top: int, end: int, path: Path):
        self.parent, self.top, self.end, self.path = parent, top, end, path
        self.owner, self.first, self.second = None, 0, 0

    def add(self, owner: int, first: int, second: int) -> None:
        self.owner = owner if self.owner is None else min(self.owner, owner)
        self.first += first
        self.second += second


class PrefixTrie:
    """Sums two values, and finds the smallest owner, over all sequences that share a prefix."""

    def __init__(self) -> None:
        self.roots: dict[Key, Node] = {}
        self.handles: dict[Key, Node] = {}
        self.below: dict[Key, Node] = {}  # by the fingerprint of a node's first depth
        self.nodes: list[Node] = []

    def _file(self, node: Node) -> None:
        self.handles[node.path.key(fattest(node.top, node.end))] = node
        self.below[node.path.key(node.top + 1)] = node

    def _grow(self, parent: Node, path: Path) -> Node:
        leaf = Node(parent, parent.end, path.end, path)
        self.nodes.append(leaf)
        self._file(leaf)
        return leaf

    def locate(self, path: Path) -> Node:
        """The deepest node that lies on the path with its whole run."""
        node = self.roots.setdefault(path.key(path.start), Node(None, path.start, path.start, path))
        low, high = path.start, path.end
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path.key(middle))
            if found is None:
                high = middle - 1
            elif found.end <= path.end and path.key(found.end) == found.path.key(found.end):
                node, low = found, found.end
            else:
                return found.parent  # the path leaves within this node's run
        return node

    def _split(self, node: Node, path: Path) -> Node:
        """Cut the node's run where the path leaves it; the upper part, which the path shares."""
        low, high = node.top + 1, min(node.end, path.end)
        while low < high:
            middle = (low + high + 1) // 2
            if path.key(middle) == node.path.key(middle):
                low = middle
            else:
                high = middle - 1
        upper = Node(node.parent, node.top, low, node.path)
        self.nodes.append(upper)
        del self.handles[node.path.key(fattest(node.top, node.end))]
        node.parent, node.top = upper, low
        self._file(upper)
        self._file(node)
        return upper

    def insert(self, path: Path, owner: int, first: int, second: int) -> None:
        node = self.locate(path)
        if node.end < path.end:
            child = self.below.get(path.key(node.end + 1))
            if child is not None:
                node = self._split(child, path)
            if node.end < path.end:
                node = self._grow(node, path)
        node.add(owner, first, second)

    def totals(self) -> Iterator[Node]:
        """All nodes, deepest first, each with the values of every sequence that goes through it."""
        for node in sorted(self.nodes, key=lambda n: -n.end):
            if node.parent.parent is not None:
                node.parent.add(node.owner, node.first, node.second)
            yield node
