"""DataFrame operators that do not depend on the mine's table layout."""
