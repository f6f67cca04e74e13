import re

import pytest

SPACE = "[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: near and exact copies, ties, odd and empty texts."""
    base = " ".join(f"w{i}" for i in range(200))
    near = base.replace("w100 ", "changed ")
    far = " ".join(f"w{i}" if i % 10 else "other" for i in range(200))
    return [(1, base), (2, near), (3, base.upper()), (4, far), (5, None), (6, ""), (7, " \n "), (8, "two words"),
            (9, "Two\twords"), (9, "two words"), (None, base), (10, "Ünï " * 3000), (11, "!!! ... 123")]
