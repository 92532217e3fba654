"""The context vector x of a customer-product pair: customer features, then product features."""

from dataclasses import dataclass

from shelfrank.sources.tables import CUSTOMER_FEATURES, PRODUCT_FEATURES


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


@dataclass(frozen=True)
class Features:
    """The feature columns of x. Cleaned features are called terms and are named x1, x2, ..."""

    customer: tuple[str, ...]
    product: tuple[str, ...]

    @property
    def size(self) -> int:
        """The dimension of the context vector."""
        return len(self.customer) + len(self.product)

    @property
    def terms(self) -> list[str]:
        """The column names of all cleaned features."""
        return [f"x{dim}" for dim in range(1, self.size + 1)]

    @property
    def customer_terms(self) -> list[str]:
        """The column names of the cleaned customer features, which come first in x."""
        return self.terms[: len(self.customer)]

    @property
    def product_terms(self) -> list[str]:
        """The column names of the cleaned product features, which come last in x."""
        return self.terms[len(self.customer) :]

    def clean_customer(self) -> list[str]:
        """Return SQL for the customer terms, replacing null and non-finite features with 0."""
        return _clean_feature_exprs(self.customer, self.customer_terms)

    def clean_product(self) -> list[str]:
        """Return SQL for the product terms, replacing null and non-finite features with 0."""
        return _clean_feature_exprs(self.product, self.product_terms)


def _clean_feature_exprs(columns: tuple[str, ...], aliases: list[str]) -> list[str]:
    return [
        f"coalesce({finite_or_null(column)}, 0D) AS {alias}"
        for column, alias in zip(columns, aliases, strict=True)
    ]


SHOP_FEATURES = Features(CUSTOMER_FEATURES, PRODUCT_FEATURES)
