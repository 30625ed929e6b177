"""Code values used in the app's tables, and date ranges for its recurring reports."""

from tallyloom.functions.dates import DayRange

TEST_ACCOUNTS = ("10000000000",)

# entry_type and order_type
DEBIT = 2

# specific_type
SIGN_IN = 1
CAMPUS = 4
PROMOTION = 28

# Ledger description values for points spent on campus: the product ("smart campus") and the reason ("deduction").
CAMPUS_PRODUCT = "智能校园"
DEDUCTION_REASON = "抵扣"

# use_type, coupon_scope and discriminator
COUPON_SPENT = 2
CAMPUS_SCOPE = "school"
RATE_COUPON = "discount"
VOUCHER = "deductible"

# pay_status and order_status
COMPLETED_PAYOUTS = ("success", "no_need")
AWAITING_SHIPMENT = "wait_seller_send_goods"
FINISHED = "trade_finished"
REFUNDED = "refunded"

PRODUCTION_TOPIC = "event-prod"

SEASON = DayRange.of("2018-11-08", "2019-02-28")
CLOSING_MONTH = DayRange.of("2019-02-01", "2019-02-28")
