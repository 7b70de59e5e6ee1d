"""Where the test tables lie: the folder holding sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
