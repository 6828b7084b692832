"""Process saved portal pages, visits and downloads."""
