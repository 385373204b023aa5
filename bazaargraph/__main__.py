"""Entry point for ``python -m bazaargraph`` and for ``spark-submit``."""

from bazaargraph.cli import main

main()
