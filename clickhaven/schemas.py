"""Fixed schemas of the warehouse's raw and derived datasets."""

from __future__ import annotations

# Raw app event fields in the order the log producer defines them.
APP_LOG_TEXT_FIELDS = [
    "account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid", "ip",
    "nettype", "osname", "osversion", "releasechannel", "resolution", "sessionid",
]
APP_LOG_COLUMNS = [
    "account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid", "ip",
    "latitude", "longitude", "nettype", "osname", "osversion", "properties",
    "releasechannel", "resolution", "sessionid", "timestamp",
]

# camelCase twins that the producer writes for some top-level keys.
CAMEL_CASE_KEYS = {
    "appid": "appId", "appversion": "appVersion", "deviceid": "deviceId",
    "devicetype": "deviceType", "eventid": "eventId", "nettype": "netType",
    "osname": "osName", "osversion": "osVersion", "releasechannel": "releaseChannel",
    "sessionid": "sessionId", "timestamp": "timeStamp",
}

ACTION_DDL = "guid BIGINT, action_time BIGINT, event_id STRING, action_timelong BIGINT, channel STRING"

ORDER_COLUMNS = ["id", "member_id", "amount", "pay_type", "order_source", "order_status",
                 "create_time", "update_time"]
ORDER_DDL = ("id BIGINT, member_id BIGINT, amount DOUBLE, pay_type INT, order_source INT, "
             "order_status INT, create_time TIMESTAMP_NTZ, update_time TIMESTAMP_NTZ")
ORDER_ITEM_COLUMNS = ["id", "order_id", "product_id", "price", "quantity", "coupon_amount",
                      "product_category_id"]

DETAIL_COLUMNS = [
    "seq", "guid", "account", "deviceid", "sessionid", "eventid", "timestamp", "properties",
    "releasechannel", "devicetype", "registerTime", "firstAccessTime", "isNew", "latitude",
    "longitude", "geoHashCode", "province", "city", "region", "dw_date",
]

# Handset and network fields of the raw event that the warehouse stores with each detail row.
HANDSET_COLUMNS = ["appid", "appversion", "carrier", "ip", "nettype", "osname", "osversion", "resolution"]
STORED_DETAIL_COLUMNS = [*DETAIL_COLUMNS[:-1], *HANDSET_COLUMNS, DETAIL_COLUMNS[-1]]

TRAFFIC_COLUMNS = [
    "guid", "sessionId", "splitSessionId", "eventId", "ts", "pageId", "pageLoadTime",
    "province", "city", "region", "deviceType", "isNew", "releaseChannel",
]

UNKNOWN_PLACE = "未知"  # "unknown": the place name given to events outside the dictionary
