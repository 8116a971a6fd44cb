import itertools
import re

import pytest

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="session")
def words():
    """Words of a text parted by white space, or with a pattern of their own."""
    return lambda text, pattern=r"[^\x20\x09-\x0D]+": re.findall(pattern, (text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="session")
def prose():
    """Made-up texts of so many words that don't repeat, a different one for each number."""
    def make(number, length):
        return " ".join(f"w{number}x{k}" for k in range(length))
    return make


@pytest.fixture(scope="session")
def connected():
    """The smallest node that each node reaches by the links."""
    def run(nodes, links):
        label = {n: n for n in nodes}
        for _ in nodes:
            for a, b in itertools.chain(links, [(b, a) for a, b in links]):
                label[a] = min(label[a], label[b])
        return label
    return run
