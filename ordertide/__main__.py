"""Entry point for ``python -m ordertide``."""

from ordertide.cli import main

raise SystemExit(main())
