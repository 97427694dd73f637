"""Entry point for ``python -m roadtick``."""

from roadtick.cli import main

main()
