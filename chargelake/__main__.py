"""CLI entry point for ``python -m chargelake``."""

from chargelake.cli import main

raise SystemExit(main())
