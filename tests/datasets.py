"""Where the test tables are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 (and odd when present)."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def table_dirs():
    """The folders whole-table checks run on: sf0.01 and, when present, the odd copy."""
    dirs = [data_dir("sf0.01")]
    odd = data_dir("odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
