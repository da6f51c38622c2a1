"""Entry point for ``python -m platewise``."""

from platewise.cli import main

main()
