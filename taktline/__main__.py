"""Entry point for ``python -m taktline`` and ``spark-submit``."""

from taktline.cli import main

main()
