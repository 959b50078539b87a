"""Optional data cleansing steps for an export. The migration does not apply any of them."""
