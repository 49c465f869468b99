"""Plans that span several operators: naming, publishing and full loads."""
