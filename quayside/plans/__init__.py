"""Jobs that chain operators over a versioned warehouse."""
