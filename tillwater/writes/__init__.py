"""Apply the application's write statements in bulk, enforcing database constraints."""
