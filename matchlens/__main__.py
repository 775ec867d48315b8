"""Entry point for ``python -m matchlens``."""

from matchlens.cli import main

if __name__ == "__main__":
    main()
