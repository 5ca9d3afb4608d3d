"""Jobs that use the full change log in Bronze rather than only the current rows."""
