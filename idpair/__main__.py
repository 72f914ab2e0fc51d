"""Entry point for ``python -m idpair`` and ``spark-submit``."""

from idpair.cli import main

if __name__ == "__main__":
    main()
