"""Layouts of the product, customer and site dimensions."""

from pyspark.sql.types import ArrayType, StructType

from orderlens.sources.layouts.layout import BIGINT, BOOLEAN, DOUBLE, STRING, Layout

DIM_PRODUCT = Layout(
    "dim_product",
    "The product catalog: one row per material, with its family and its place in the product hierarchy.",
    (
        ("material", STRING, "Code of the sellable item (SKU); the key."),
        ("client_item_no", STRING, "The item's number in the maker's own catalog."),
        (
            "material_parent_cd",
            STRING,
            "Code of the product family, the level at which supply is rationed.",
        ),
        ("material_desc", STRING, "Name of the item."),
        ("material_parent_desc", STRING, "Name of the product family."),
        ("gbu", STRING, "Business unit, the top level of the product hierarchy."),
        ("franchise", STRING, "Franchise, the second level of the product hierarchy."),
        ("category", STRING, "Category, the third level of the product hierarchy."),
        ("brand", STRING, "Brand, the lowest level of the product hierarchy."),
        ("each_upc", STRING, "Bar code printed on a single unit."),
        ("case_upc", STRING, "Bar code printed on a case."),
        ("case_pack_size", BIGINT, "How many eaches make one case."),
        ("list_price", DOUBLE, "Price of one each before discounts."),
        (
            "npi_ind",
            BOOLEAN,
            "True while the item counts as a new product introduction.",
        ),
        (
            "dstn_chn_sts_cd",
            STRING,
            "Channel status: 31 on sale, 32 discontinued, 33 or 37 obsolete.",
        ),
        ("dstn_chn_sts_desc", STRING, "The channel status in words."),
        (
            "mfg_plnt_cd",
            STRING,
            "The site that makes the item; see dim_location.plnt_cd.",
        ),
    ),
)

DIM_CUSTOMER = Layout(
    "dim_customer",
    "The customer list: one row per delivery address, with its buying account, banner and segment.",
    (
        ("ship_to_num", STRING, "Number of the delivery address; the key."),
        ("ship_to_nm", STRING, "Name of the delivery address."),
        (
            "key_cust_num",
            STRING,
            "Number of the banner (key customer) that the address belongs to.",
        ),
        (
            "key_cust_nm",
            STRING,
            "Name of the banner. Different banners can share a name.",
        ),
        ("sold_to_pt", STRING, "Number of the account that places the orders."),
        ("sold_to_nm", STRING, "Name of the account that places the orders."),
        (
            "cust_seg_cd",
            STRING,
            "Trade segment, which is also the customer group for allocation.",
        ),
        ("geo_clus_cust_chnl_cd", STRING, "Sales area of the customer."),
    ),
)

_LANE_LEADS = ArrayType(
    StructType().add("cust_seg_cd", STRING).add("lane_base_lead", DOUBLE)
)

DIM_LOCATION = Layout(
    "dim_location",
    "The site list: one row per factory or distribution centre. A site can be both, or neither.",
    (
        ("plnt_cd", STRING, "Code of the site; the key."),
        ("plnt_nm", STRING, "Name of the site."),
        ("is_distribution_center", BOOLEAN, "True if orders ship from the site."),
        ("is_manufacturing_site", BOOLEAN, "True if products are made at the site."),
        ("geo_ctry_nm", STRING, "Country that the site is in."),
        (
            "lane_leads",
            _LANE_LEADS,
            "Usual days from order to goods issue, for each customer segment.",
        ),
    ),
)
