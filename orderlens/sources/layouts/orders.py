"""Schemas for the order tables: the raw feed, the open order book and the delivery history."""

from orderlens.sources.layouts.layout import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    Layout,
)

ORDER_FEED = Layout(
    "order_feed",
    "Raw order-line messages. Each holds the whole line; they can arrive late, out of order or twice.",
    (
        ("line_id", BIGINT, "The order line that the message is about."),
        ("revision", INT, "Version of the line; the highest is current."),
        ("changed_ts", TIMESTAMP, "When the line changed in the order system."),
        ("received_ts", TIMESTAMP, "When the message first arrived."),
        ("sales_doc", STRING, "Sales order number."),
        ("item", STRING, "Position of the line on the order."),
        ("ship_to_num", STRING, "Delivery address; see dim_customer.ship_to_num."),
        ("material", STRING, "Item ordered; see dim_product.material."),
        ("plnt_cd", STRING, "Shipping site; see dim_location.plnt_cd."),
        ("order_date", DATE, "Day the order was placed."),
        ("order_type_cd", STRING, "Code of the order type."),
        ("lead_days", DOUBLE, "Quoted wait for the material, in days."),
        ("handling_days", INT, "Days from material availability to goods issue."),
        (
            "request_offset_days",
            INT,
            "Days from goods issue to the date the customer asked for.",
        ),
        ("lead_adjust_days", DOUBLE, "Days added to the usual lead time of the lane."),
        ("advance_days", INT, "Days from the delivery note to goods issue."),
        ("slip_days", DOUBLE, "Days shipped after plan; null until the line ships."),
        ("order_qty", DOUBLE, "Units ordered."),
        (
            "kept_fraction",
            DOUBLE,
            "Share of an open line that can be confirmed; null if all of it.",
        ),
        ("lost_fraction", DOUBLE, "Share cut on delivery; null if there is no cut."),
        ("cancel_cd", STRING, "Why the line was cancelled; null if it was not."),
        ("reject_cd", STRING, "Why the line was rejected; null if it was not."),
        ("cut_cd", STRING, "Why the line was cut."),
        ("delivery_block_cd", STRING, "Block that stops the delivery, if any."),
        ("billing_block_cd", STRING, "Block that stops the invoice, if any."),
        ("credit_block_cd", STRING, "Block set by credit control, if any."),
        ("remark", STRING, "Free text from the order desk."),
    ),
)

# Stock columns are appended dynamically for each distribution centre; see stock_columns.
SHIPMENTS = Layout(
    "shipments",
    "The open order book: one row per order line that has yet to ship, with the stock that the line saw.",
    (
        ("line_id", BIGINT, "Number given to the line on loading; the key."),
        ("name_1", STRING, "Customer name as printed on the order."),
        ("sold_to_pt", STRING, "The account that placed the order."),
        (
            "sales_doc",
            STRING,
            "Sales order number. Even with item, it does not identify a line.",
        ),
        ("created_on", DATE, "Day the order was placed."),
        ("req_dlv_dt", DATE, "Day the customer asked for."),
        ("item", STRING, "Position of the line on the order."),
        ("material", STRING, "Item ordered; see dim_product.material."),
        (
            "dibi",
            BIGINT,
            "Numeric code passed through from the order system; no report uses it.",
        ),
        (
            "db",
            BIGINT,
            "Second numeric code passed through from the order system; no report uses it.",
        ),
        ("itca", STRING, "Item category of the line in the order system."),
        (
            "su",
            STRING,
            'Unit that the customer orders in: "CS" for cases or "EA" for eaches.',
        ),
        ("shpt", STRING, "Shipping site; see dim_location.plnt_cd."),
        ("mad_date", DATE, "Day the material is expected to be available."),
        ("gi_date", DATE, "Day the goods are planned to leave the site."),
        ("confirmed_qty", DOUBLE, "Eaches promised to the customer."),
        ("order_quantity", DOUBLE, "Eaches ordered."),
        ("rj", STRING, "Rejection code; null unless the line was rejected."),
        ("route", STRING, "Transport route from the shipping site."),
        ("po_number", STRING, "The customer's own purchase order number."),
        (
            "delivery_header_description",
            STRING,
            "How the order system releases the delivery.",
        ),
        ("line_block_description", STRING, "Hold placed on this line alone, if any."),
        (
            "delivery_block_cd",
            STRING,
            "Block that stops the delivery; null if there is none.",
        ),
        ("delivery_block_desc", STRING, "The delivery block in words."),
        (
            "billing_block_cd",
            STRING,
            "Block that stops the invoice; null if there is none.",
        ),
        ("billing_block_desc", STRING, "The billing block in words."),
        (
            "credit_block_cd",
            STRING,
            "Block set by credit control; null if there is none.",
        ),
        ("credit_block_desc", STRING, "The credit block in words."),
        ("rejection_description", STRING, "The rejection code in words."),
        (
            "forward_scheduling_flag",
            BOOLEAN,
            "True if the dates were planned forward from availability.",
        ),
        ("matl_shrt_desc", STRING, "Name of the item."),
        ("sc_gbu_desc", STRING, "Business unit of the item."),
        ("sc_fran_desc", STRING, "Franchise of the item."),
        ("sc_cat_desc", STRING, "Category of the item."),
        ("sc_brnd_desc", STRING, "Brand of the item."),
        ("matl_parnt_cd", STRING, "Code of the item's product family."),
        ("matl_parnt_desc", STRING, "Name of the item's product family."),
        ("dsply_ind", STRING, '"X" if the item is a store display, else null.'),
        ("npi_ind", STRING, '"X" if the item is a new product, else null.'),
        (
            "display_line_flag",
            BOOLEAN,
            "True if the order desk's report shows the line.",
        ),
        ("npi_line_flag", BOOLEAN, "True if the line is for a new product."),
        (
            "future_dated_po_flag",
            BOOLEAN,
            "True if the customer ordered ahead for a later date.",
        ),
        ("list_price", DOUBLE, "Price of one each before discounts."),
        ("unit_unconfirmed", DOUBLE, "Eaches ordered but not promised."),
        ("gts_order", DOUBLE, "Ordered eaches at list price."),
        ("gts_confirmed", DOUBLE, "Confirmed eaches at list price."),
        ("gts_unconfirmed", DOUBLE, "Unconfirmed eaches at list price."),
        (
            "ufr",
            DOUBLE,
            "Percentage of the line that is confirmed; 0 if nothing is ordered.",
        ),
        ("fr", DOUBLE, "The same percentage as ufr, under its second name."),
        ("client_item_no", STRING, "The item's number in the maker's own catalog."),
        ("gbu", STRING, "Business unit of the item, as sales reports name it."),
        ("need_state_ds", STRING, "Consumer need that the brand is marketed for."),
        (
            "sales_franchise",
            STRING,
            "Sales team's grouping of the item, by category and brand.",
        ),
        ("key_cust_num", STRING, "Number of the customer's banner."),
        ("key_cust_nm", STRING, "Name of the customer's banner."),
        ("cust_matl_num", STRING, "The customer's own number for the item, if known."),
        ("dstn_chn_sts_cd", STRING, "Channel status of the item, as a bare code."),
        ("ship_dt", DATE, "The same day as gi_date, under its second name."),
        (
            "report_refreshed_dt",
            TIMESTAMP,
            "When this snapshot of the order book was taken.",
        ),
    ),
)

HISTORICAL = Layout(
    "historical",
    "The delivery history: one row per past order line, with its dates, quantities and reasons for any shortfall.",
    (
        ("line_id", BIGINT, "Number given to the line on loading; the key."),
        ("line_item_cat_cd", STRING, "Item category of the line in the order system."),
        (
            "late_fl_mad_ind",
            STRING,
            '"YES" if the line shipped after its planned day, else "NO".',
        ),
        ("cust_po_num", STRING, "Number of the order document."),
        ("geo_clus_cust_chnl_cd", STRING, "Sales area of the customer."),
        (
            "cust_seg_cd",
            STRING,
            "Trade segment of the customer. With plnt_cd it names the lane.",
        ),
        ("key_cust_nm", STRING, "Name of the customer's banner."),
        ("key_cust_num", STRING, "Number of the customer's banner."),
        ("delv_doc_num", STRING, "Number of the delivery note."),
        ("ship_to_cust_nm", STRING, "Name of the delivery address."),
        ("ship_to_cust_num", STRING, "Delivery address; see dim_customer.ship_to_num."),
        ("sold_to_cust_nm", STRING, "Name of the account that placed the order."),
        (
            "delv_hdr_blk_cd",
            STRING,
            "Block on the whole delivery; null if there was none.",
        ),
        ("delv_hdr_blk_desc", STRING, "The delivery block in words."),
        (
            "mad_fisc_yr_mo_num",
            STRING,
            "Calendar month of the order date, like 2023_01.",
        ),
        ("mad_fisc_yr_nbr", INT, "ISO year of the order date."),
        ("mad_fisc_yr_wk_num", STRING, "ISO week of the order date, like 2022_wk52."),
        (
            "pgi_fisc_yr_mo_num",
            STRING,
            "Calendar month of the planned goods issue, like 2023_01.",
        ),
        ("pgi_fisc_yr_nbr", INT, "ISO year of the planned goods issue."),
        (
            "pgi_fisc_yr_wk_num",
            STRING,
            "ISO week of the planned goods issue, like 2022_wk52.",
        ),
        ("fst_actl_ship_dt", DATE, "Day the line shipped; null if it has not."),
        ("ordr_matl_alloc_dt", DATE, "Day the order was placed."),
        ("fst_delv_crt_dt", DATE, "Day the delivery note was created."),
        (
            "data_prvdr_cls_nm",
            STRING,
            "Class label passed through from the data provider.",
        ),
        (
            "trd_cstm_mng_cd",
            STRING,
            "Trade management code passed through from the order system.",
        ),
        (
            "data_prvdr_brk_out_val",
            STRING,
            "Breakout label passed through from the data provider.",
        ),
        ("dstn_chn_sts_cd", STRING, "Channel status of the item, as code-description."),
        (
            "fst_plan_gi_dt",
            DATE,
            "Day the goods were planned to leave; reporting periods go by this date.",
        ),
        ("matl_desc", STRING, "Name of the item when the line was loaded."),
        ("geo_ctry_nm", STRING, "Country of the shipping site."),
        (
            "pom_seg_desc",
            STRING,
            'Portfolio segment. "NA" is a label here, not a missing value.',
        ),
        ("mfg_site_nm", STRING, "Name of the site that makes the item."),
        ("plnt_cd", STRING, "Shipping site; see dim_location.plnt_cd."),
        ("plnt_nm", STRING, "Name of the shipping site when the line was loaded."),
        ("regn_brnd_desc", STRING, "Brand of the item."),
        ("regn_cat_desc", STRING, "Category of the item."),
        ("regn_fran_desc", STRING, "Franchise of the item."),
        ("regn_globl_bu_desc", STRING, "Business unit of the item."),
        ("material", STRING, "Item ordered; see dim_product.material."),
        ("ordr_qty", DOUBLE, "Cases ordered."),
        (
            "delv_qty",
            DOUBLE,
            "Cases delivered, or due to be delivered if the line has not shipped.",
        ),
        (
            "cut_qty",
            DOUBLE,
            "Cases ordered but not delivered, also through cancellation or rejection.",
        ),
        ("ordr_val", DOUBLE, "Ordered quantity times the list price."),
        ("delv_val", DOUBLE, "Delivered quantity times the list price."),
        ("ordr_type_cd", STRING, "Code of the order type."),
        (
            "ordr_type_desc",
            STRING,
            'The order type in words. Only "Standard" lines count for fill rates.',
        ),
        (
            "cancelled_fl",
            STRING,
            '"YES" if the customer cancelled the line, else "NO".',
        ),
        ("cancelled_rsn_cd", STRING, "Why the line was cancelled; null if it was not."),
        ("cancelled_rsn_desc", STRING, "The cancellation reason in words."),
        (
            "cut_rsn_prim_cd",
            STRING,
            "Main reason for a supply cut; null on cancelled and rejected lines.",
        ),
        ("cut_rsn_prim_desc", STRING, "The main cut reason in words."),
        ("cut_rsn_seco_cd", STRING, "Further reason for the cut, if one was recorded."),
        ("cut_rsn_seco_desc", STRING, "The further cut reason in words."),
        (
            "rjctn_rsn_prim_cd",
            STRING,
            "Main reason for rejecting the line; null if it was not rejected.",
        ),
        ("rjctn_rsn_prim_desc", STRING, "The main rejection reason in words."),
        (
            "rjctn_rsn_seco_cd",
            STRING,
            "Further reason for the rejection, if one was recorded.",
        ),
        ("rjctn_rsn_seco_desc", STRING, "The further rejection reason in words."),
        (
            "cust_req_delv_dt",
            DATE,
            "Day the customer asked for; on-time rates go by this date.",
        ),
    ),
)

# History tables built by this library also record the outcome of each order line.
SETTLED_HISTORY = HISTORICAL.plus(
    ("outcome", STRING, "How the line ended: cancelled, rejected, cut or full."),
    (
        "reason_cd",
        STRING,
        "The code that explains the outcome; null for a full delivery.",
    ),
)
