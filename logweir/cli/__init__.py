"""The ``logweir`` CLI: ``arguments`` defines the parser, ``commands`` runs the jobs, ``main`` is the entry point."""
