"""Where the tests find their data folders."""

import os


def data_folder(name: str) -> str:
    """One of the folders sf0.001, sf0.01, sf0.1 and odd in the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
