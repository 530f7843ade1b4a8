"""DataFrame operators of the primer selection workflow."""
