"""Five what-if incidents that can be injected into a dataset, and the checks that detect them."""
