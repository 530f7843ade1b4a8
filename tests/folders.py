"""Where the stored test tables lie."""

from __future__ import annotations

import os


def folder(name: str) -> str:
    """A table folder below the test data folder, e.g. ``sf0.001`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
